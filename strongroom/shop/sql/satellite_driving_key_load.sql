WITH staged AS (
    SELECT concat_ws('||', shop_code, sku, supplier_code).hashed() AS link_supply_key,
        concat_ws('||', shop_code, sku).hashed() AS hub_product_key,
        supplier_code, is_active, dss_event_datetime, dss_load_datetime, dss_sequence_no,
        concat(is_active, '||', supplier_code).hashed() AS dss_change_hash
    FROM supply
), by_load AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY link_supply_key, dss_load_datetime ORDER BY dss_sequence_no) = 1
), by_event AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY hub_product_key, dss_event_datetime ORDER BY dss_load_datetime, dss_sequence_no) = 1
)
SELECT * FROM by_load
QUALIFY dss_change_hash IS DISTINCT FROM
    lag(dss_change_hash) OVER (PARTITION BY link_supply_key ORDER BY dss_load_datetime)
UNION
SELECT * FROM by_event
QUALIFY dss_change_hash IS DISTINCT FROM
    lag(dss_change_hash) OVER (PARTITION BY hub_product_key ORDER BY dss_event_datetime)
