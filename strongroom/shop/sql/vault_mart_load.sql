WITH line_batches AS (
    SELECT *, concat_ws('||', shop_code, order_id, line_no) AS line_key, concat_ws('||', shop_code, sku) AS product_key
    FROM order_line
    QUALIFY row_number() OVER (PARTITION BY line_key, dss_load_datetime ORDER BY dss_sequence_no) = 1
), line_changes AS (
    SELECT *, concat(quantity, '/', unit_price, '/', product_key) AS state FROM line_batches
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY line_key ORDER BY dss_load_datetime)
), last_lines AS (
    SELECT * FROM line_changes QUALIFY row_number() OVER (PARTITION BY line_key ORDER BY dss_load_datetime DESC) = 1
), prices AS (
    SELECT concat_ws('||', shop_code, sku) AS product_key, list_price, dss_load_datetime, run_time
    FROM product WHERE '-1' NOT IN (shop_code, sku)
    QUALIFY row_number() OVER (PARTITION BY product_key, dss_load_datetime ORDER BY dss_sequence_no) = 1
)
SELECT (l.line_key).hashed() AS hub_line_key, (l.product_key).hashed() AS hub_product_key, l.quantity, l.unit_price,
    p.list_price, l.dss_load_datetime, l.run_time AS dss_update_datetime
FROM last_lines l
LEFT JOIN prices p ON p.product_key = l.product_key AND p.run_time <= l.run_time
QUALIFY row_number() OVER (PARTITION BY l.line_key ORDER BY p.dss_load_datetime DESC) = 1
