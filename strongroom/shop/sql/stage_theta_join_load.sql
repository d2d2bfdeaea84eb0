WITH offers AS (
    SELECT DISTINCT *, trim(valid_from, ' ') AS first_day,
        coalesce(nullif(trim(valid_to, ' '), ''), '9999-12-31') AS last_day
    FROM price_feed
    WHERE '-1' NOT IN (shop_code, sku) AND first_day ~ '^\d{4}-\d\d-\d\d$' AND last_day ~ '^\d{4}-\d\d-\d\d$'
        AND least(first_day, last_day) >= '0001'
)
SELECT l.shop_code, l.order_id, l.line_no, l.sku, l.order_datetime, o.supplier_code, o.cost_price,
    o.dss_load_datetime AS offer_load_datetime, o.dss_sequence_no AS offer_sequence_no,
    (SELECT max(extracted) FROM (SELECT DISTINCT dss_load_datetime AS extracted FROM assortment)
        WHERE extracted <= l.order_datetime) AS extract_datetime,
    l.dss_load_datetime
FROM latest_line l
LEFT JOIN offers o ON o.shop_code = l.shop_code AND o.sku = l.sku
    AND l.order_datetime::DATE BETWEEN try_cast(o.first_day AS DATE) AND try_cast(o.last_day AS DATE)
