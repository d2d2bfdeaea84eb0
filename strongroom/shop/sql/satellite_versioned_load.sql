WITH staged AS (
    SELECT *, concat_ws('||', shop_code, sku).hashed() AS hub_product_key,
        concat(brand, '||', category_code, '||', description, '||', list_price, '||', product_name).hashed()
            AS dss_change_hash
    FROM product
), per_batch AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY hub_product_key, dss_load_datetime ORDER BY dss_sequence_no) = 1
), kept AS (
    SELECT * FROM per_batch
    QUALIFY dss_change_hash IS DISTINCT FROM
        lag(dss_change_hash) OVER (PARTITION BY hub_product_key ORDER BY dss_load_datetime)
)
SELECT hub_product_key, product_name, brand, category_code, list_price, description,
    dss_load_datetime, dss_record_source, dss_change_hash, dss_load_datetime AS dss_start_datetime,
    (row_number() OVER (PARTITION BY hub_product_key ORDER BY dss_load_datetime))::INT AS dss_version,
    run_time AS dss_create_datetime
FROM kept
