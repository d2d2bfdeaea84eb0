-- The version in force at a load time always has the price of that batch's first row of the product.
WITH compared AS (
    SELECT dss_load_datetime, list_price IS NOT DISTINCT FROM first_value(list_price) OVER (
        PARTITION BY concat_ws('||', shop_code, sku), dss_load_datetime ORDER BY dss_sequence_no) AS is_equal
    FROM product
)
SELECT dss_load_datetime, count(*) FILTER (is_equal) AS recovered, count(*) FILTER (NOT is_equal) AS shadowed,
    0::BIGINT AS missing
FROM compared
GROUP BY ALL
