WITH lines AS (
    SELECT shop_code, order_id, count(*) AS counted, sum(quantity * unit_price::DECIMAL(28, 2)) AS summed
    FROM latest_line
    WHERE '-1' NOT IN (shop_code, order_id)
    GROUP BY ALL
)
SELECT shop_code, order_id, total_price, coalesce(counted, 0) AS line_count, coalesce(summed, 0) AS line_total,
    CASE
        WHEN dss_load_datetime IS NULL THEN 'no_header'
        WHEN counted IS NULL THEN 'no_lines'
        WHEN total_price IS NULL THEN 'no_total'
        WHEN total_price <> line_total THEN 'mismatch'
    END AS finding
FROM latest_order FULL JOIN lines USING (shop_code, order_id)
WHERE finding IS NOT NULL
