-- The landing tables with their keys cleaned, and with the time of the run that first sees each row.
WITH web_request AS (
    SELECT * REPLACE (
        coalesce(nullif(upper(trim(shop_code, ' ')), ''), '-1') AS shop_code,
        coalesce(sid, -1) AS sid,
        coalesce(request_id, -1) AS request_id),
        request_id AS raw_request_id,
        if(dss_load_datetime < '2024-02-15', '2024-02-15', '2024-04-01')::TIMESTAMP AS run_time
    FROM load_web_request
), request_order AS (
    SELECT * REPLACE (
        coalesce(nullif(upper(trim(shop_code, ' ')), ''), '-1') AS shop_code,
        coalesce(sid, -1) AS sid,
        coalesce(request_id, -1) AS request_id,
        coalesce(nullif(upper(trim(order_id, ' ')), ''), '-1') AS order_id),
        order_id AS raw_order_id,
        if(dss_load_datetime < '2024-02-15', '2024-02-15', '2024-04-01')::TIMESTAMP AS run_time
    FROM load_request_order
), order_line AS (
    SELECT * REPLACE (
        coalesce(nullif(upper(trim(shop_code, ' ')), ''), '-1') AS shop_code,
        coalesce(nullif(upper(trim(order_id, ' ')), ''), '-1') AS order_id,
        coalesce(line_no, -1) AS line_no,
        coalesce(nullif(upper(trim(sku, ' ')), ''), '-1') AS sku),
        coalesce(customer_id, -1) AS customer_key,
        if(dss_load_datetime < '2024-02-15', '2024-02-15', '2024-04-01')::TIMESTAMP AS run_time
    FROM load_order_line
), product AS (
    SELECT * REPLACE (
        coalesce(nullif(upper(trim(shop_code, ' ')), ''), '-1') AS shop_code,
        coalesce(nullif(upper(trim(sku, ' ')), ''), '-1') AS sku),
        if(dss_load_datetime < '2024-02-15', '2024-02-15', '2024-04-01')::TIMESTAMP AS run_time
    FROM load_product
), stock AS (
    SELECT * REPLACE (
        coalesce(nullif(upper(trim(shop_code, ' ')), ''), '-1') AS shop_code,
        coalesce(nullif(upper(trim(sku, ' ')), ''), '-1') AS sku)
    FROM load_product_stock
), supply AS (
    SELECT * REPLACE (
        coalesce(nullif(upper(trim(shop_code, ' ')), ''), '-1') AS shop_code,
        coalesce(nullif(upper(trim(sku, ' ')), ''), '-1') AS sku,
        coalesce(nullif(upper(trim(supplier_code, ' ')), ''), '-1') AS supplier_code)
    FROM load_product_supplier
), assortment AS (
    SELECT * REPLACE (
        coalesce(nullif(upper(trim(shop_code, ' ')), ''), '-1') AS shop_code,
        coalesce(nullif(upper(trim(sku, ' ')), ''), '-1') AS sku)
    FROM load_assortment
), price_feed AS (
    SELECT * REPLACE (
        coalesce(nullif(upper(trim(shop_code, ' ')), ''), '-1') AS shop_code,
        coalesce(nullif(upper(trim(sku, ' ')), ''), '-1') AS sku,
        coalesce(nullif(upper(trim(supplier_code, ' ')), ''), '-1') AS supplier_code)
    FROM load_price_feed
), shop_customer AS (
    SELECT * REPLACE (coalesce(customer_id, -1) AS customer_id), 1 AS source_rank FROM load_shop_customer
), crm_customer AS (
    SELECT * EXCLUDE (same_as_id) REPLACE (coalesce(customer_id, -1) AS customer_id), 2 AS source_rank
    FROM load_crm_customer
), any_customer AS (
    SELECT * FROM shop_customer UNION ALL SELECT * FROM crm_customer
), shop AS (
    SELECT * REPLACE (coalesce(nullif(upper(trim(shop_code, ' ')), ''), '-1') AS shop_code) FROM load_shop
), latest_line AS (
    SELECT * FROM order_line
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, order_id, line_no ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
), latest_order AS (
    SELECT * FROM request_order WHERE '-1' NOT IN (shop_code, order_id)
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, order_id ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
), latest_product AS (
    SELECT * FROM product WHERE '-1' NOT IN (shop_code, sku)
    QUALIFY row_number() OVER (PARTITION BY shop_code, sku ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
), latest_account AS (
    SELECT * FROM load_shop_customer WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
)
