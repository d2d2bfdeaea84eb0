SELECT l.shop_code, l.order_id, l.line_no, l.customer_id,
    CASE WHEN l.customer_id IS NULL THEN 'unknown' WHEN c.customer_id IS NULL THEN 'inferred' ELSE 'known' END
        AS member_kind,
    l.line_status, l.quantity, l.unit_price
FROM latest_line l LEFT JOIN latest_account c ON c.customer_id = l.customer_id
