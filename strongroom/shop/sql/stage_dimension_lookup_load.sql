SELECT l.shop_code, l.order_id, l.line_no,
    coalesce(s.shop_id, -1) AS dim_shop_key,
    coalesce(buyer.customer_id, -2) AS dim_customer_key,
    coalesce(recipient.customer_id, -2) AS dim_recipient_key,
    l.quantity, l.unit_price
FROM latest_line l
LEFT JOIN shop s ON s.shop_code = l.shop_code
LEFT JOIN latest_account buyer ON buyer.customer_id = l.customer_id
LEFT JOIN latest_account recipient ON recipient.customer_id = l.recipient_id
