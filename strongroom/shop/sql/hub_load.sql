SELECT concat_ws('||', shop_code, sku).hashed() AS hub_product_key, shop_code, sku,
    dss_load_datetime, dss_record_source, run_time AS dss_create_datetime
FROM product
QUALIFY row_number() OVER (PARTITION BY shop_code, sku ORDER BY dss_load_datetime, dss_sequence_no) = 1
