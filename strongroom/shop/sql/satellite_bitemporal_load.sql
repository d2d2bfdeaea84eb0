WITH staged AS (
    SELECT concat_ws('||', shop_code, sku).hashed() AS hub_product_key, displayable_quantity, dss_event_datetime,
        dss_load_datetime, dss_sequence_no, dss_record_source, concat(displayable_quantity).hashed() AS dss_change_hash
    FROM stock
), by_load AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY hub_product_key, dss_load_datetime ORDER BY dss_sequence_no) = 1
), by_event AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY hub_product_key, dss_event_datetime ORDER BY dss_load_datetime, dss_sequence_no) = 1
), kept AS (
    SELECT * FROM by_load
    QUALIFY dss_change_hash IS DISTINCT FROM
        lag(dss_change_hash) OVER (PARTITION BY hub_product_key ORDER BY dss_load_datetime)
    UNION
    SELECT * FROM by_event
    QUALIFY dss_change_hash IS DISTINCT FROM
        lag(dss_change_hash) OVER (PARTITION BY hub_product_key ORDER BY dss_event_datetime)
)
SELECT * EXCLUDE (dss_sequence_no), dss_load_datetime AS dss_start_datetime,
    (row_number() OVER (PARTITION BY hub_product_key ORDER BY dss_load_datetime, dss_sequence_no))::INT AS dss_version
FROM kept
