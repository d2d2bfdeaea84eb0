WITH per_batch AS (
    SELECT * REPLACE (if(run_time > '2024-02-15', delivery_date, NULL) AS delivery_date),
        concat_ws('||', shop_code, order_id, line_no).hashed() AS hub_line_key
    FROM order_line
    QUALIFY row_number() OVER (PARTITION BY hub_line_key, dss_load_datetime ORDER BY dss_sequence_no) = 1
), kept AS (
    SELECT *, concat(delivery_date, '||', line_status, '||', quantity, '||', unit_price).hashed() AS dss_change_hash
    FROM per_batch
    QUALIFY dss_change_hash IS DISTINCT FROM
        lag(dss_change_hash) OVER (PARTITION BY hub_line_key ORDER BY dss_load_datetime)
)
SELECT hub_line_key, line_status, quantity, unit_price, delivery_date, dss_load_datetime, dss_change_hash,
    (row_number() OVER (PARTITION BY hub_line_key ORDER BY dss_load_datetime))::INT AS dss_version,
    run_time AS dss_create_datetime
FROM kept
