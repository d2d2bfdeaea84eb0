SELECT concat_ws('||', shop_code, order_id, customer_id, sku, delivery_date).hashed() AS link_delivery_key,
    concat_ws('||', shop_code, order_id).hashed() AS hub_order_key,
    concat(customer_id).hashed() AS hub_customer_key,
    concat_ws('||', shop_code, sku).hashed() AS hub_product_key,
    *
FROM (
    SELECT DISTINCT shop_code, order_id, customer_key AS customer_id, sku,
        coalesce(delivery_date::VARCHAR, '0001-01-01') AS delivery_date, dss_load_datetime, dss_record_source
    FROM order_line
)
