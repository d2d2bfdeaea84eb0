SELECT coalesce(c.customer_id, -1) AS dim_customer_key, c.full_name, c.segment,
    count(*) AS line_count,
    count(DISTINCT (l.shop_code, l.order_id)) AS order_count,
    coalesce(sum(l.quantity * l.unit_price::DECIMAL(28, 2)), 0) AS revenue
FROM latest_line l
LEFT JOIN latest_account c ON c.customer_id = l.customer_id AND c.customer_id <> -1
GROUP BY ALL
