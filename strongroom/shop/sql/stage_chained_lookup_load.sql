WITH deliveries AS (
    SELECT [shop_code, sku] AS member, category_code AS refers_to, dss_load_datetime, dss_sequence_no FROM product
    UNION ALL
    SELECT [coalesce(nullif(upper(trim(category_code, ' ')), ''), '-1')], parent_code,
        dss_load_datetime, dss_sequence_no
    FROM load_category
), per_batch AS (
    SELECT member, coalesce(nullif(upper(trim(refers_to, ' ')), ''), '-1') AS code, dss_load_datetime
    FROM deliveries WHERE NOT list_contains(member, '-1')
    QUALIFY row_number() OVER (PARTITION BY member, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), versions AS (
    SELECT * FROM per_batch
    QUALIFY code IS DISTINCT FROM lag(code) OVER (PARTITION BY member ORDER BY dss_load_datetime)
), newest AS (
    SELECT member, count(*)::INT AS version, arg_max(code, dss_load_datetime) AS code FROM versions GROUP BY member
)
SELECT l.shop_code, l.order_id, l.line_no, l.sku,
    coalesce(p.version, -1) AS product_version, coalesce(p.code, '-1') AS category_code,
    coalesce(c.version, -1) AS category_version, coalesce(c.code, '-1') AS parent_code,
    coalesce(above.version, -1) AS parent_version
FROM latest_line l
LEFT JOIN newest p ON p.member = [l.shop_code, l.sku]
LEFT JOIN newest c ON c.member = [p.code]
LEFT JOIN newest above ON above.member = [c.code]
