WITH per_batch AS (
    SELECT * FROM product WHERE '-1' NOT IN (shop_code, sku)
    QUALIFY row_number() OVER (PARTITION BY shop_code, sku, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), opening AS (
    SELECT * FROM per_batch
    QUALIFY [list_price] IS DISTINCT FROM
        lag([list_price]) OVER (PARTITION BY shop_code, sku ORDER BY dss_load_datetime)
), price AS (
    SELECT shop_code, sku, list_price, row_number() OVER w AS version, dss_load_datetime AS opened,
        lead(dss_load_datetime, 1, TIMESTAMP 'infinity') OVER w AS superseded
    FROM opening
    WINDOW w AS (PARTITION BY shop_code, sku ORDER BY dss_load_datetime)
)
SELECT l.shop_code, l.order_id, l.line_no, l.sku, l.order_datetime,
    coalesce(p.version, -1)::INT AS price_version, p.list_price
FROM latest_line l
LEFT JOIN price p ON p.shop_code = l.shop_code AND p.sku = l.sku
    AND (p.version = 1 OR p.opened <= l.order_datetime) AND l.order_datetime < p.superseded
