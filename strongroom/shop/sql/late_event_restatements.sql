WITH compared AS (
    SELECT *, max(dss_event_datetime) OVER (
        PARTITION BY shop_code, sku ORDER BY dss_load_datetime
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS known_until
    FROM (SELECT DISTINCT * FROM stock)
)
SELECT shop_code, sku, dss_load_datetime, known_until,
    min(dss_event_datetime) FILTER (dss_event_datetime <= known_until) AS restate_from,
    count(*) FILTER (dss_event_datetime <= known_until) AS late_count,
    count(*) AS row_count
FROM compared
GROUP BY ALL
HAVING late_count > 0
