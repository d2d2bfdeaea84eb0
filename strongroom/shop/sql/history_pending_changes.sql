WITH per_batch AS (
    SELECT *, (times, coalesce(raw_order_id, ''), total_price) AS state FROM request_order
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, sid, request_id, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), opening AS (
    SELECT * FROM per_batch WHERE run_time = '2024-02-15'
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime)
), head AS (
    SELECT shop_code, sid, request_id, last(state ORDER BY dss_load_datetime) AS stored_state,
        count(*)::INT AS stored_version, max(dss_load_datetime) AS stored_load_time
    FROM opening
    GROUP BY ALL
), pending AS (
    SELECT * FROM per_batch WHERE run_time = '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime DESC) = 1
)
SELECT shop_code, sid, request_id, times, raw_order_id AS order_id, total_price, dss_load_datetime,
    stored_version, stored_load_time
FROM pending LEFT JOIN head USING (shop_code, sid, request_id)
WHERE state IS DISTINCT FROM stored_state
