WITH RECURSIVE category AS (
    SELECT coalesce(nullif(upper(trim(category_code, ' ')), ''), '-1') AS code,
        last(upper(trim(parent_code, ' ')) ORDER BY dss_load_datetime, dss_sequence_no) AS parent
    FROM load_category
    WHERE code <> '-1'
    GROUP BY ALL
), climb AS (
    SELECT code AS descendant, code AS ancestor, parent, [code] AS visited FROM category
    UNION ALL
    SELECT climb.descendant, c.code, c.parent, list_append(climb.visited, c.code)
    FROM climb JOIN category c ON c.code = climb.parent
    WHERE NOT list_contains(climb.visited, c.code)
), own AS (
    SELECT upper(trim(p.category_code, ' ')) AS descendant, count(DISTINCT (shop_code, sku)) AS products,
        sum(l.quantity * l.unit_price::DECIMAL(28, 2)) AS amount
    FROM latest_product p LEFT JOIN latest_line l USING (shop_code, sku)
    GROUP BY ALL
)
SELECT ancestor AS category_code, count(*) AS category_count, (max(len(visited)) - 1)::INT AS height,
    coalesce(sum(products), 0)::BIGINT AS product_count, coalesce(sum(amount), 0) AS revenue
FROM climb LEFT JOIN own USING (descendant)
GROUP BY ALL
