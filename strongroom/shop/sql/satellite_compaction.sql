WITH staged AS (
    SELECT *, concat_ws('||', shop_code, sku).hashed() AS hub_product_key, [displayable_quantity] AS state FROM stock
), per_batch AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY hub_product_key, dss_load_datetime ORDER BY dss_sequence_no) = 1
), kept AS (
    SELECT * FROM per_batch
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY hub_product_key, dss_load_datetime::DATE ORDER BY dss_load_datetime)
), marked AS (
    SELECT hub_product_key, dss_load_datetime, displayable_quantity,
        state IS NOT DISTINCT FROM lag(state) OVER (PARTITION BY hub_product_key ORDER BY dss_load_datetime)
            AS is_repeat
    FROM kept
)
SELECT *,
    if(is_repeat, NULL, row_number() OVER (PARTITION BY hub_product_key, is_repeat ORDER BY dss_load_datetime))::INT
        AS dss_version
FROM marked
