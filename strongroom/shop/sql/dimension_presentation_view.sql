SELECT shop_code, sku, coalesce(product_name, 'unknown') AS product_name, coalesce(brand, 'unknown') AS brand,
    round(coalesce(list_price, 0))::DECIMAL(18, 0) AS list_price, brand || ' ' || product_name AS label
FROM (SELECT * FROM latest_product UNION ALL BY NAME SELECT 'unknown' AS shop_code, 'unknown' AS sku)
