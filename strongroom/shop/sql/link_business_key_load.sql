WITH sighting AS (
    SELECT *, TIMESTAMP '2024-04-01' AS run_time FROM price_feed
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2024-04-02' AS run_time FROM supply
)
SELECT concat_ws('||', shop_code, sku, supplier_code).hashed() AS link_supply_key, shop_code, sku, supplier_code,
    dss_load_datetime, dss_record_source,
    min(run_time) OVER (PARTITION BY shop_code, sku, supplier_code) AS dss_create_datetime,
    run_time AS dss_update_datetime
FROM sighting
QUALIFY row_number() OVER (
    PARTITION BY shop_code, sku, supplier_code ORDER BY dss_load_datetime, run_time, dss_sequence_no) = 1
