SELECT shop_code, sku, dss_event_datetime::DATE AS event_date, displayable_quantity, dss_load_datetime,
    TIMESTAMP '2024-04-01' AS dss_create_datetime
FROM stock
