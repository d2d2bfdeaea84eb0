WITH staged AS (
    SELECT 'price' AS satellite, concat_ws('||', shop_code, sku) AS key_text, concat(list_price) AS state,
        dss_load_datetime, dss_sequence_no
    FROM product
    UNION ALL
    SELECT 'stock', concat_ws('||', shop_code, sku), concat(displayable_quantity), dss_load_datetime, dss_sequence_no
    FROM stock
), per_batch AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY satellite, key_text, dss_load_datetime ORDER BY dss_sequence_no) = 1
), kept AS (
    SELECT *, key_text.hashed() AS hub_product_key FROM per_batch
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY satellite, key_text ORDER BY dss_load_datetime)
), per_snapshot AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 7 DAY)) AS snapshot
    FROM kept
)
SELECT hub_product_key, snapshot AS snapshot_datetime,
    max(dss_load_datetime) FILTER (satellite = 'price' AND dss_load_datetime <= snapshot) AS price_load_datetime,
    max(dss_load_datetime) FILTER (satellite = 'stock' AND dss_load_datetime <= snapshot) AS stock_load_datetime
FROM per_snapshot
GROUP BY ALL
