WITH pointer AS (
    SELECT 'product' AS relation, [shop_code, sku] AS parts, dss_load_datetime FROM order_line
    UNION ALL SELECT 'customer', [customer_key::VARCHAR], dss_load_datetime FROM order_line
    UNION ALL SELECT 'request', [shop_code, sid::VARCHAR, request_id::VARCHAR], dss_load_datetime FROM request_order
), master AS (
    SELECT 'product' AS relation, concat_ws('||', shop_code, sku) AS business_key FROM product
    UNION ALL SELECT 'customer', customer_id::VARCHAR FROM any_customer
    UNION ALL SELECT 'request', concat_ws('||', shop_code, sid, request_id) FROM web_request
), used AS (
    SELECT relation, array_to_string(parts, '||') AS business_key, count(*) AS row_count,
        min(dss_load_datetime) AS first_seen, max(dss_load_datetime) AS last_seen
    FROM pointer
    WHERE NOT list_contains(parts, '-1')
    GROUP BY ALL
)
SELECT * FROM used ANTI JOIN master USING (relation, business_key)
