WITH sighting AS (
    SELECT customer_id, dss_load_datetime, dss_sequence_no, dss_record_source, source_rank FROM any_customer
    UNION ALL
    SELECT customer_key, dss_load_datetime, dss_sequence_no, dss_record_source, 3 FROM order_line
)
SELECT concat(customer_id).hashed() AS hub_customer_key, customer_id, dss_load_datetime, dss_record_source,
    make_timestamp(2024, 4, min(source_rank) OVER (PARTITION BY customer_id), 0, 0, 0) AS dss_create_datetime,
    make_timestamp(2024, 4, source_rank, 0, 0, 0) AS dss_update_datetime
FROM sighting
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY dss_load_datetime, source_rank, dss_sequence_no) = 1
