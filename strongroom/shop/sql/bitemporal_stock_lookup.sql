SELECT l.shop_code, l.order_id, l.line_no, l.sku, l.order_datetime,
    last(r.displayable_quantity ORDER BY r.dss_event_datetime, r.dss_load_datetime, r.dss_sequence_no)
        FILTER (r.dss_load_datetime <= l.order_datetime) AS known_quantity,
    last(r.displayable_quantity ORDER BY r.dss_event_datetime, r.dss_load_datetime, r.dss_sequence_no)
        AS actual_quantity
FROM latest_line l
LEFT JOIN stock r ON r.shop_code = l.shop_code AND r.sku = l.sku AND '-1' NOT IN (r.shop_code, r.sku)
    AND r.dss_event_datetime <= l.order_datetime
GROUP BY ALL
