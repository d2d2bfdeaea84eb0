SELECT l.shop_code, l.order_id, l.line_no, l.sku,
    CASE WHEN '-1' IN (l.shop_code, l.sku) THEN 'unknown' WHEN p.sku IS NULL THEN 'inferred' ELSE 'known' END
        AS member_kind,
    if(member_kind = 'unknown', 'unknown', l.sku) AS member_sku,
    (coalesce(p.dss_load_datetime, '0001-01-01')).as_text() AS member_load_datetime
FROM latest_line l
LEFT JOIN latest_product p ON p.shop_code = l.shop_code AND p.sku = l.sku
