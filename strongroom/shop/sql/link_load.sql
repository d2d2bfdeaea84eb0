SELECT * EXCLUDE (dss_sequence_no) FROM (
    SELECT concat_ws('||', shop_code, order_id, customer_key, sku).hashed() AS link_purchase_key,
        concat_ws('||', shop_code, order_id).hashed() AS hub_order_key,
        concat(customer_key).hashed() AS hub_customer_key,
        concat_ws('||', shop_code, sku).hashed() AS hub_product_key,
        dss_load_datetime, dss_sequence_no, dss_record_source, run_time AS dss_create_datetime
    FROM order_line
)
QUALIFY row_number() OVER (
    PARTITION BY link_purchase_key, hub_order_key, hub_customer_key, hub_product_key
    ORDER BY dss_load_datetime, dss_sequence_no) = 1
