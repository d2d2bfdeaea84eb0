WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY shop_code, sku ORDER BY dss_event_datetime, dss_load_datetime, dss_sequence_no) AS place
    FROM supply
    WHERE '-1' NOT IN (shop_code, sku)
), matched AS (
    SELECT l.shop_code, l.order_id, l.line_no, l.sku,
        last(if(s.is_active = 0, NULL, s.supplier_code) ORDER BY s.place) AS supplier_code
    FROM latest_line l
    LEFT JOIN ranked s ON s.shop_code = l.shop_code AND s.sku = l.sku AND l.order_datetime IS NOT NULL
        AND (s.place = 1 OR s.dss_event_datetime <= l.order_datetime)
    GROUP BY ALL
)
SELECT shop_code, order_id, line_no,
    concat_ws('||', shop_code, order_id).hashed() AS hub_order_key,
    concat_ws('||', shop_code, sku).hashed() AS hub_product_key,
    if(supplier_code IS NULL, repeat('0', 32), supplier_code.hashed()) AS hub_supplier_key
FROM matched
