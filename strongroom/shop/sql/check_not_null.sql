WITH checked(table_name, column_names) AS (
    VALUES ('load_web_request', ['shop_code', 'sid', 'request_id']),
        ('load_order_line', ['shop_code', 'order_id', 'line_no', 'customer_id', 'sku']),
        ('load_product_stock', ['shop_code', 'sku', 'dss_event_datetime'])
), as_text AS (
    SELECT 'load_web_request' AS table_name, COLUMNS(*)::VARCHAR FROM load_web_request
    UNION ALL BY NAME SELECT 'load_order_line' AS table_name, COLUMNS(*)::VARCHAR FROM load_order_line
    UNION ALL BY NAME SELECT 'load_product_stock' AS table_name, COLUMNS(*)::VARCHAR FROM load_product_stock
), cell AS (
    SELECT *, true AS is_row
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, count(is_row) AS row_count,
    count(is_row) FILTER (value IS NULL) AS null_count,
    count(is_row) FILTER (trim(value, ' ') = '') AS blank_count,
    null_count + blank_count = 0 AS passed
FROM (SELECT table_name, unnest(column_names || ['dss_load_datetime', 'dss_record_source']) AS column_name FROM checked)
LEFT JOIN cell USING (table_name, column_name)
GROUP BY table_name, column_name
