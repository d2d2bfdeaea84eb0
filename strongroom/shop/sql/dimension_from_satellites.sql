WITH price AS (
    SELECT shop_code, sku, dss_load_datetime, first(list_price ORDER BY dss_sequence_no) AS list_price
    FROM product GROUP BY ALL
), availability AS (
    SELECT shop_code, sku, dss_load_datetime, first(displayable_quantity > 0 ORDER BY dss_sequence_no) AS in_stock
    FROM stock GROUP BY ALL
), moment AS (
    SELECT shop_code, sku, dss_load_datetime FROM price UNION SELECT shop_code, sku, dss_load_datetime FROM availability
), opening AS (
    SELECT m.*, p.list_price, a.in_stock
    FROM moment m
    ASOF LEFT JOIN price p ON p.shop_code = m.shop_code AND p.sku = m.sku AND m.dss_load_datetime >= p.dss_load_datetime
    ASOF LEFT JOIN availability a
        ON a.shop_code = m.shop_code AND a.sku = m.sku AND m.dss_load_datetime >= a.dss_load_datetime
    QUALIFY (list_price, in_stock) IS DISTINCT FROM
        lag((list_price, in_stock)) OVER (PARTITION BY m.shop_code, m.sku ORDER BY m.dss_load_datetime)
)
SELECT shop_code, sku, (row_number() OVER w)::INT AS dss_version, list_price, in_stock,
    (if(row_number() OVER w = 1, '0001-01-01', dss_load_datetime)).as_text() AS dss_start_datetime,
    (coalesce(lead(dss_load_datetime) OVER w - INTERVAL 1 MICROSECOND, '9999-12-31')).as_text() AS dss_end_datetime
FROM opening
WINDOW w AS (PARTITION BY shop_code, sku ORDER BY dss_load_datetime)
