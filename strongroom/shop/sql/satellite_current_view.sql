WITH staged AS (
    SELECT *, concat_ws('||', shop_code, sku, supplier_code).hashed() AS link_supply_key FROM supply
), per_batch AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY link_supply_key, dss_load_datetime ORDER BY dss_sequence_no) = 1
), kept AS (
    SELECT * FROM per_batch
    QUALIFY [is_active] IS DISTINCT FROM lag([is_active]) OVER (PARTITION BY link_supply_key ORDER BY dss_load_datetime)
)
SELECT link_supply_key, supplier_code, dss_load_datetime AS dss_start_datetime, dss_record_source,
    (row_number() OVER w)::INT AS dss_version
FROM kept
WINDOW w AS (PARTITION BY link_supply_key ORDER BY dss_load_datetime)
QUALIFY lead(dss_load_datetime) OVER w IS NULL AND is_active = 1
