WITH satellite AS (
    SELECT DISTINCT *, concat_ws('||', shop_code, sku).hashed() AS hub_product_key FROM supply
)
SELECT hub_product_key, supplier_code, is_active, dss_load_datetime, dss_sequence_no,
    (if(row_number() OVER w = 1, '0001-01-01', dss_event_datetime)).as_text() AS dss_effectivity_datetime,
    (CASE
        WHEN is_active = 0 THEN dss_event_datetime
        ELSE coalesce(lead(dss_event_datetime) OVER w - INTERVAL 1 MICROSECOND, '9999-12-31')
    END).as_text() AS dss_expiry_datetime
FROM satellite
WINDOW w AS (PARTITION BY hub_product_key ORDER BY dss_event_datetime, dss_load_datetime, dss_sequence_no)
