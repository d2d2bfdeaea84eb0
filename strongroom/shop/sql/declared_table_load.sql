WITH stripped AS (
    SELECT nullif(trim(COLUMNS(lambda name: name NOT LIKE 'dss%'), ' '), '') AS '\0_text',
        dss_load_datetime, dss_sequence_no
    FROM load_price_feed
)
SELECT if(length(shop_code_text) <= 3, shop_code_text, NULL) AS shop_code,
    if(length(sku_text) <= 20, sku_text, NULL) AS sku,
    if(length(supplier_code_text) <= 20, supplier_code_text, NULL) AS supplier_code,
    if(cost_price_text ~ '^-?[0-9]{1,7}(\.[0-9]{1,2})?$', try_cast(cost_price_text AS DECIMAL(9, 2)), NULL)
        AS cost_price,
    if(min_quantity_text ~ '^[0-9]{1,3}$', try_cast(min_quantity_text AS UTINYINT), NULL)::SMALLINT AS min_quantity,
    if(valid_from_text ~ '^\d{4}-\d\d-\d\d$' AND valid_from_text >= '0001', try_cast(valid_from_text AS DATE), NULL)
        AS valid_from,
    if(valid_to_text ~ '^\d{4}-\d\d-\d\d$' AND valid_to_text >= '0001', try_cast(valid_to_text AS DATE), NULL)
        AS valid_to,
    dss_load_datetime, dss_sequence_no,
    CASE
        WHEN shop_code IS NULL THEN 'shop_code'
        WHEN sku IS NULL THEN 'sku'
        WHEN supplier_code IS NULL THEN 'supplier_code'
        WHEN cost_price IS NULL THEN 'cost_price'
        WHEN min_quantity IS NULL AND min_quantity_text IS NOT NULL THEN 'min_quantity'
        WHEN valid_from IS NULL THEN 'valid_from'
        WHEN valid_to IS NULL AND valid_to_text IS NOT NULL THEN 'valid_to'
    END AS rejected_for
FROM stripped
