-- Every key meets every extract. An extract has a say about a key if it has the key or is full.
WITH extracts AS (
    SELECT dss_load_datetime, max(if(is_full = 1, 1, 0)) AS is_full FROM assortment GROUP BY ALL
), sighting AS (
    SELECT DISTINCT shop_code, sku, dss_load_datetime, 1 AS seen FROM assortment
), verdict AS (
    SELECT shop_code, sku, dss_load_datetime, coalesce(seen, 0) AS is_active, is_full
    FROM (SELECT * FROM (SELECT DISTINCT shop_code, sku FROM assortment), extracts)
    LEFT JOIN sighting USING (shop_code, sku, dss_load_datetime)
    WHERE seen = 1 OR is_full = 1
)
SELECT * FROM verdict
QUALIFY is_active <> lag(is_active, 1, 0) OVER (PARTITION BY shop_code, sku ORDER BY dss_load_datetime)
