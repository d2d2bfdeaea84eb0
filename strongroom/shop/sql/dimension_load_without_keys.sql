WITH offered AS (
    SELECT *, concat(brand, '||', list_price, '||', product_name) AS state FROM product
    WHERE '-1' NOT IN (shop_code, sku)
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, sku, run_time ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
), written AS (
    SELECT * FROM offered
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY shop_code, sku ORDER BY run_time)
)
SELECT shop_code, sku, product_name, brand, list_price, dss_load_datetime.as_text() AS dss_load_datetime,
    min(run_time) OVER (PARTITION BY shop_code, sku) AS dss_create_datetime, run_time AS dss_update_datetime
FROM written
QUALIFY run_time = max(run_time) OVER (PARTITION BY shop_code, sku)
UNION ALL
SELECT 'unknown', 'unknown', NULL, NULL, NULL, '0001-01-01 00:00:00.000000',
    TIMESTAMP '2024-02-15', TIMESTAMP '2024-02-15'
