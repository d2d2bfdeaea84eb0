WITH per_batch AS (
    SELECT *, concat(customer_id).hashed() AS hub_customer_key FROM shop_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id, dss_load_datetime ORDER BY dss_sequence_no) = 1
), offered AS (
    SELECT 'contact' AS satellite, hub_customer_key, dss_load_datetime,
        concat(city, '||', email, '||', full_name).hashed() AS dss_change_hash
    FROM per_batch
    UNION ALL
    SELECT 'profile', hub_customer_key, dss_load_datetime,
        concat(birth_date, '||', newsletter::INT, '||', segment).hashed()
    FROM per_batch
)
SELECT * FROM offered
QUALIFY dss_change_hash IS DISTINCT FROM
    lag(dss_change_hash) OVER (PARTITION BY satellite, hub_customer_key ORDER BY dss_load_datetime)
