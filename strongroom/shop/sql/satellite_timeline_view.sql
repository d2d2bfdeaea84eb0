WITH staged AS (
    SELECT *, concat_ws('||', shop_code, sku).hashed() AS hub_product_key FROM product
), per_batch AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY hub_product_key, dss_load_datetime ORDER BY dss_sequence_no) = 1
), kept AS (
    SELECT * FROM per_batch
    QUALIFY [list_price] IS DISTINCT FROM
        lag([list_price]) OVER (PARTITION BY hub_product_key ORDER BY dss_load_datetime)
)
SELECT hub_product_key, list_price, dss_load_datetime,
    (if(row_number() OVER w = 1, '0001-01-01', dss_load_datetime)).as_text() AS dss_start_datetime,
    (coalesce(lead(dss_load_datetime) OVER w - INTERVAL 1 MICROSECOND, '9999-12-31')).as_text() AS dss_end_datetime
FROM kept
WINDOW w AS (PARTITION BY hub_product_key ORDER BY dss_load_datetime)
