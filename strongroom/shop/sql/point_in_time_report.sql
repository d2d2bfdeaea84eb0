WITH per_snapshot AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 7 DAY)) AS snapshot
    FROM (SELECT true AS is_price, * FROM product UNION ALL BY NAME SELECT false AS is_price, * FROM stock)
), known AS (
    SELECT snapshot,
        first(list_price ORDER BY dss_load_datetime DESC, dss_sequence_no)
            FILTER (is_price AND dss_load_datetime <= snapshot) AS price,
        first(displayable_quantity ORDER BY dss_load_datetime DESC, dss_sequence_no)
            FILTER (NOT is_price AND dss_load_datetime <= snapshot) AS quantity
    FROM per_snapshot
    GROUP BY concat_ws('||', shop_code, sku), snapshot
)
SELECT snapshot AS snapshot_datetime, count(price) AS priced_products,
    count(*) FILTER (quantity > 0) AS stocked_products,
    coalesce(sum(quantity * price::DECIMAL(28, 2)), 0) AS stock_value
FROM known
GROUP BY ALL
