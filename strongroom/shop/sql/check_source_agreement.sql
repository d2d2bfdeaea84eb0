WITH latest_contact AS (
    SELECT * FROM load_crm_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
), pair AS (
    SELECT customer_id, unnest(['full_name', 'email', 'city', 'segment']) AS attribute,
        nullif(unnest([s.full_name, s.email, s.city, s.segment]), '') AS shop_value,
        nullif(unnest([c.full_name, c.email, c.city, c.segment]), '') AS crm_value
    FROM latest_account s JOIN latest_contact c USING (customer_id)
)
SELECT *, CASE
    WHEN shop_value IS NULL THEN 'shop_missing'
    WHEN crm_value IS NULL THEN 'crm_missing'
    WHEN upper(trim(shop_value, ' ')) = upper(trim(crm_value, ' ')) THEN 'spelling'
    ELSE 'conflict'
END AS finding
FROM pair
WHERE shop_value IS DISTINCT FROM crm_value
