WITH satellite AS (
    SELECT DISTINCT concat_ws('||', shop_code, sku).hashed() AS hub_product_key, displayable_quantity,
        dss_event_datetime, dss_load_datetime, dss_sequence_no
    FROM stock
)
SELECT *,
    (if(row_number() OVER by_load = 1, '0001-01-01', dss_load_datetime)).as_text() AS dss_start_datetime,
    (coalesce(lead(dss_load_datetime) OVER by_load - INTERVAL 1 MICROSECOND, '9999-12-31')).as_text()
        AS dss_end_datetime,
    (if(row_number() OVER by_event = 1, '0001-01-01', dss_event_datetime)).as_text() AS dss_effectivity_datetime,
    (coalesce(lead(dss_event_datetime) OVER by_event - INTERVAL 1 MICROSECOND, '9999-12-31')).as_text()
        AS dss_expiry_datetime
FROM satellite
WINDOW by_load AS (PARTITION BY hub_product_key ORDER BY dss_load_datetime, dss_sequence_no),
    by_event AS (PARTITION BY hub_product_key ORDER BY dss_event_datetime, dss_load_datetime, dss_sequence_no)
