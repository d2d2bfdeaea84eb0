WITH latest_shop AS (
    SELECT * FROM shop WHERE shop_code <> '-1'
    QUALIFY row_number() OVER (PARTITION BY shop_code ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
)
SELECT coalesce(nullif(s.sales_region, ''), 'unknown') AS sales_region,
    coalesce(nullif(p.brand, ''), 'unknown') AS brand,
    coalesce(nullif(c.segment, ''), 'unknown') AS segment,
    coalesce(strftime(l.order_datetime, '%Y-%m'), 'unknown') AS order_month,
    count(*) AS line_count,
    coalesce(sum(l.quantity), 0)::BIGINT AS units,
    coalesce(sum(l.quantity * l.unit_price::DECIMAL(28, 2)), 0) AS revenue
FROM latest_line l
LEFT JOIN latest_shop s ON s.shop_code = l.shop_code
LEFT JOIN latest_product p ON p.shop_code = l.shop_code AND p.sku = l.sku
LEFT JOIN latest_account c ON c.customer_id = l.customer_id AND c.customer_id <> -1
GROUP BY ALL
