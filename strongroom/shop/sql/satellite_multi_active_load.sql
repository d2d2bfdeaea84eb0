WITH staged AS (
    SELECT concat_ws('||', shop_code, order_id).hashed() AS hub_order_key, line_no, line_status, quantity, unit_price,
        dss_load_datetime, dss_sequence_no,
        concat(line_status, '||', quantity, '||', unit_price).hashed() AS dss_change_hash
    FROM order_line
), per_batch AS (
    SELECT * EXCLUDE (dss_sequence_no) FROM staged
    QUALIFY row_number() OVER (PARTITION BY hub_order_key, line_no, dss_load_datetime ORDER BY dss_sequence_no) = 1
), kept AS (
    SELECT * FROM per_batch
    QUALIFY dss_change_hash IS DISTINCT FROM
        lag(dss_change_hash) OVER (PARTITION BY hub_order_key, line_no ORDER BY dss_load_datetime)
)
SELECT *, (row_number() OVER (PARTITION BY hub_order_key, line_no ORDER BY dss_load_datetime))::INT AS dss_version
FROM kept
