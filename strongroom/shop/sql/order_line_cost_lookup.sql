WITH stripped AS (
    SELECT nullif(trim(COLUMNS(lambda name: name NOT LIKE 'dss%'), ' '), '') AS '\0_text',
        dss_load_datetime, dss_sequence_no
    FROM load_price_feed
), listed AS (
    SELECT upper(shop_code_text) AS shop_code, upper(sku_text) AS sku, upper(supplier_code_text) AS supplier_code,
        try_cast(cost_price_text AS DECIMAL(9, 2)) AS cost_price, try_cast(valid_from_text AS DATE) AS valid_from,
        coalesce(valid_to_text, '9999-12-31') AS last_text, try_cast(last_text AS DATE) AS valid_to,
        dss_load_datetime, dss_sequence_no
    FROM stripped
    WHERE length(shop_code_text) <= 3 AND length(sku_text) <= 20 AND length(supplier_code_text) <= 20
        AND cost_price_text ~ '^-?[0-9]{1,7}(\.[0-9]{1,2})?$'
        AND (min_quantity_text IS NULL OR min_quantity_text ~ '^\d{1,3}$' AND try_cast(min_quantity_text AS INT) <= 255)
        AND valid_from_text ~ '^\d{4}-\d\d-\d\d$' AND last_text ~ '^\d{4}-\d\d-\d\d$'
        AND least(valid_from_text, last_text) >= '0001'
)
SELECT l.shop_code, l.order_id, l.line_no, l.sku, l.order_datetime::DATE AS order_date, p.supplier_code, p.cost_price
FROM latest_line l
LEFT JOIN listed p ON p.shop_code = l.shop_code AND p.sku = l.sku AND '-1' NOT IN (p.shop_code, p.sku)
    AND l.order_datetime::DATE BETWEEN p.valid_from AND p.valid_to
QUALIFY row_number() OVER (
    PARTITION BY l.shop_code, l.order_id, l.line_no
    ORDER BY p.valid_to DESC, p.dss_load_datetime DESC, p.dss_sequence_no DESC) = 1
