WITH per_batch AS (
    SELECT *, (times, coalesce(raw_order_id, ''), total_price) AS state FROM request_order
    WHERE dss_load_datetime < '2024-02-15'
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, sid, request_id, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), opening AS (
    SELECT * FROM per_batch
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime)
), history AS (
    SELECT coalesce(max(dss_load_datetime), '0001-01-01') AS mark FROM opening
)
SELECT (row_number() OVER (ORDER BY dss_load_datetime))::INT AS batch_no, dss_load_datetime, count(*) AS row_count,
    mark.as_text() AS high_water_mark
FROM request_order JOIN history ON dss_load_datetime >= mark
GROUP BY dss_load_datetime, mark
