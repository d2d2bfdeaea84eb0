-- Every key meets every extract. An extract has a say about a key if it has the key or is full.
WITH extracts AS (
    SELECT dss_load_datetime, bool_or(is_full = 1) AS is_full FROM assortment GROUP BY ALL
), sighting AS (
    SELECT DISTINCT shop_code, sku, dss_load_datetime, 1 AS seen FROM assortment
), listed AS (
    SELECT shop_code, sku, max(dss_load_datetime) AS last_seen FROM assortment GROUP BY ALL
), turn AS (
    SELECT shop_code, sku, last_seen, dss_load_datetime, coalesce(seen, 0) AS status
    FROM (SELECT * FROM listed, extracts)
    LEFT JOIN sighting USING (shop_code, sku, dss_load_datetime)
    WHERE seen = 1 OR is_full
    QUALIFY status <> lag(coalesce(seen, 0), 1, 0) OVER (PARTITION BY shop_code, sku ORDER BY dss_load_datetime)
)
SELECT shop_code, sku, last(status ORDER BY dss_load_datetime) AS is_active, max(dss_load_datetime) AS status_since,
    last_seen, count(*) FILTER (status = 0) AS delete_count
FROM turn
GROUP BY ALL
