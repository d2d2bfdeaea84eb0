SELECT concat_ws('||', shop_code, sku).hashed() AS hub_product_key, displayable_quantity,
    dss_event_datetime, dss_load_datetime, dss_record_source
FROM stock
QUALIFY row_number() OVER (
    PARTITION BY concat_ws('||', shop_code, sku)
    ORDER BY dss_event_datetime DESC, dss_load_datetime DESC, dss_sequence_no DESC) = 1
