WITH landed AS (
    SELECT 'load_web_request' AS table_name, dss_record_source, dss_load_datetime FROM load_web_request
    UNION ALL SELECT 'load_request_order', dss_record_source, dss_load_datetime FROM load_request_order
    UNION ALL SELECT 'load_order_line', dss_record_source, dss_load_datetime FROM load_order_line
    UNION ALL SELECT 'load_product', dss_record_source, dss_load_datetime FROM load_product
    UNION ALL SELECT 'load_product_stock', dss_record_source, dss_load_datetime FROM load_product_stock
    UNION ALL SELECT 'load_product_supplier', dss_record_source, dss_load_datetime FROM load_product_supplier
    UNION ALL SELECT 'load_assortment', dss_record_source, dss_load_datetime FROM load_assortment
    UNION ALL SELECT 'load_price_feed', dss_record_source, dss_load_datetime FROM load_price_feed
    UNION ALL SELECT 'load_shop_customer', dss_record_source, dss_load_datetime FROM load_shop_customer
    UNION ALL SELECT 'load_crm_customer', dss_record_source, dss_load_datetime FROM load_crm_customer
    UNION ALL SELECT 'load_category', dss_record_source, dss_load_datetime FROM load_category
    UNION ALL SELECT 'load_shop', dss_record_source, dss_load_datetime FROM load_shop
), marked AS (
    SELECT *, max(dss_load_datetime) OVER (PARTITION BY table_name, dss_record_source) AS high_water_mark FROM landed
)
SELECT table_name, dss_record_source, count(DISTINCT dss_load_datetime) AS batch_count, count(*) AS row_count,
    high_water_mark, count(*) FILTER (dss_load_datetime = high_water_mark) AS last_batch_rows
FROM marked
GROUP BY ALL
