WITH delivery AS (
    SELECT DISTINCT customer_id, dss_load_datetime, dss_sequence_no,
        concat(city, '||', email, '||', full_name, '||', segment).hashed() AS dss_change_hash
    FROM shop_customer
)
SELECT *, (dss_change_hash IS DISTINCT FROM lag(dss_change_hash) OVER w)::INT AS is_hash_change,
    (dss_load_datetime IS DISTINCT FROM lag(dss_load_datetime) OVER w)::INT AS is_load_time_change
FROM delivery
WINDOW w AS (PARTITION BY customer_id ORDER BY dss_load_datetime, dss_sequence_no)
