WITH known AS (
    SELECT * FROM (
        SELECT 'product' AS source, * FROM product
        UNION ALL BY NAME SELECT 'stock' AS source, * FROM stock
        UNION ALL BY NAME SELECT 'assortment' AS source, * FROM assortment
    )
    WHERE dss_load_datetime <= '2024-03-01'
), per_key AS (
    SELECT shop_code, sku, min(dss_load_datetime) AS first_seen,
        first(list_price ORDER BY dss_load_datetime DESC, dss_sequence_no) FILTER (source = 'product') AS list_price,
        first(displayable_quantity ORDER BY dss_load_datetime DESC, dss_sequence_no) FILTER (source = 'stock')
            AS displayable_quantity,
        max(dss_load_datetime) FILTER (source = 'assortment') AS last_listed
    FROM known
    GROUP BY ALL
)
SELECT * EXCLUDE (last_listed), CASE
    WHEN last_listed < (SELECT max(dss_load_datetime) FROM known WHERE is_full = 1) THEN 0
    WHEN last_listed IS NOT NULL THEN 1
END AS is_active
FROM per_key
