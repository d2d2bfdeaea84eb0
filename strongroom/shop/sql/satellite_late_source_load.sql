WITH per_batch AS (
    SELECT *, concat(city, '||', segment) AS state FROM any_customer
    QUALIFY row_number() OVER (PARTITION BY source_rank, customer_id, dss_load_datetime ORDER BY dss_sequence_no) = 1
), first_run AS (
    SELECT * FROM per_batch WHERE source_rank = 1
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY dss_load_datetime)
), candidate AS (
    SELECT * FROM (SELECT * FROM first_run UNION ALL SELECT * FROM per_batch WHERE source_rank = 2)
    QUALIFY row_number() OVER (PARTITION BY customer_id, dss_load_datetime ORDER BY source_rank) = 1
)
SELECT concat(customer_id).hashed() AS hub_customer_key, city, segment, dss_load_datetime, dss_record_source,
    make_timestamp(2024, 4, source_rank, 0, 0, 0) AS dss_create_datetime
FROM candidate
QUALIFY source_rank = 1 OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY dss_load_datetime)
