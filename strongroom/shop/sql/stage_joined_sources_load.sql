SELECT l.shop_code, l.order_id, l.line_no, l.sku, l.quantity, o.total_price, p.brand,
    greatest(l.dss_load_datetime, o.dss_load_datetime, p.dss_load_datetime) AS dss_load_datetime
FROM latest_line l
LEFT JOIN latest_order o ON o.shop_code = l.shop_code AND o.order_id = l.order_id
LEFT JOIN latest_product p ON p.shop_code = l.shop_code AND p.sku = l.sku
