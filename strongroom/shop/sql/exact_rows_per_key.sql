SELECT *, count(*) AS key_rows, sum(count(*)) OVER (PARTITION BY table_name) AS table_rows
FROM (
    SELECT 'load_web_request' AS table_name, concat_ws('||', shop_code, sid) AS business_key FROM web_request
    UNION ALL SELECT 'load_product_stock', concat_ws('||', shop_code, sku) FROM stock
    UNION ALL SELECT 'load_order_line', concat(customer_key) FROM order_line
)
GROUP BY table_name, business_key
