WITH per_batch AS (
    SELECT *, concat(city, '||', segment).hashed() AS dss_change_hash FROM any_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id, dss_load_datetime ORDER BY source_rank, dss_sequence_no) = 1
), kept AS (
    SELECT * FROM per_batch
    QUALIFY dss_change_hash IS DISTINCT FROM
        lag(dss_change_hash) OVER (PARTITION BY customer_id ORDER BY dss_load_datetime)
)
SELECT concat(customer_id).hashed() AS hub_customer_key, customer_id,
    first_value(dss_load_datetime) OVER w AS first_seen, first_value(dss_record_source) OVER w AS first_source,
    city, segment, dss_load_datetime, dss_change_hash, (row_number() OVER w)::INT AS dss_version
FROM kept
WINDOW w AS (PARTITION BY customer_id ORDER BY dss_load_datetime)
