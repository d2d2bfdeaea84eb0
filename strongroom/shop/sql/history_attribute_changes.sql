WITH per_batch AS (
    SELECT *, list_transform(
        [product_name, brand, category_code, list_price::VARCHAR, description], lambda text: nullif(text, '')) AS state
    FROM product
    QUALIFY row_number() OVER (PARTITION BY shop_code, sku, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), edit AS (
    SELECT *, lag(state) OVER (PARTITION BY shop_code, sku ORDER BY dss_load_datetime) AS before FROM per_batch
    QUALIFY before IS NOT NULL AND before IS DISTINCT FROM state
), cell AS (
    SELECT shop_code, sku,
        (1 + row_number() OVER (PARTITION BY shop_code, sku ORDER BY dss_load_datetime))::INT AS dss_version,
        dss_load_datetime,
        unnest(['product_name', 'brand', 'category_code', 'list_price', 'description']) AS attribute,
        unnest(before) AS old_value, unnest(state) AS new_value, dss_record_source
    FROM edit
)
SELECT * FROM cell WHERE old_value IS DISTINCT FROM new_value
