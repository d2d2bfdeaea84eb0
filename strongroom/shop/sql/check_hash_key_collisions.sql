WITH raw AS (
    SELECT shop_code, sku FROM load_product
    UNION ALL SELECT shop_code, sku FROM load_order_line
    UNION ALL SELECT shop_code, sku FROM load_price_feed
), spelled AS (
    SELECT [shop_code, sku] AS raw_key,
        list_transform([shop_code, sku], lambda part: coalesce(nullif(upper(trim(part, ' ')), ''), '-1')) AS clean_key
    FROM raw
), hashed AS (
    SELECT *, array_to_string(clean_key, '||').hashed() AS hub_product_key FROM spelled
)
SELECT hub_product_key, count(DISTINCT raw_key) AS spelling_count, count(DISTINCT clean_key) AS key_count,
    count(*) AS row_count,
    CASE
        WHEN key_count > 1 THEN 'collision'
        WHEN bool_or(list_contains(clean_key, '-1')) THEN 'missing_key'
        ELSE 'spelling'
    END AS finding
FROM hashed
GROUP BY hub_product_key
HAVING spelling_count > 1
