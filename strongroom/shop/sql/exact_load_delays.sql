WITH delay AS (
    SELECT 'load_web_request' AS table_name, dss_record_source, epoch_us(dss_load_datetime - times) AS ticks
    FROM web_request
    UNION ALL
    SELECT 'load_product_stock', dss_record_source, epoch_us(dss_load_datetime - dss_event_datetime) FROM stock
)
SELECT table_name, dss_record_source, list(ticks // 1000000 - (ticks % 1000000 < 0)::INT) AS delays
FROM delay
WHERE ticks IS NOT NULL
GROUP BY ALL
