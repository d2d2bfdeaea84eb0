WITH cell AS (
    SELECT dss_record_source, column_name, nullif(trim(raw, ' '), '') AS value
    FROM load_price_feed
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (shop_code, cost_price, min_quantity, valid_from, valid_to))
), judged AS (
    SELECT *, CASE
        WHEN value IS NULL THEN NULL
        WHEN column_name = 'shop_code' THEN length(value) <= 3
        WHEN column_name = 'cost_price' THEN value ~ '^-?[0-9]{1,7}(\.[0-9]{1,2})?$'
        WHEN column_name = 'min_quantity' THEN value ~ '^[0-9]{1,3}$' AND try_cast(value AS INT) <= 255
        ELSE value ~ '^\d{4}-\d\d-\d\d$' AND value >= '0001' AND try_cast(value AS DATE) IS NOT NULL
    END AS fits
    FROM cell
)
SELECT dss_record_source, column_name, count(*) FILTER (value IS NULL) AS missing_count,
    count(*) FILTER (fits) AS fit_count, count(*) FILTER (NOT fits) AS misfit_count,
    min(value) FILTER (NOT fits) AS example
FROM judged
GROUP BY ALL
