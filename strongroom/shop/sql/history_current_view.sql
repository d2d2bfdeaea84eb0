WITH per_batch AS (
    SELECT *, (times, coalesce(raw_order_id, ''), total_price) AS state FROM request_order
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, sid, request_id, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), opening AS (
    SELECT * FROM per_batch
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime)
)
SELECT shop_code, sid, request_id, times, raw_order_id AS order_id, total_price, dss_load_datetime,
    (row_number() OVER w)::INT AS dss_version
FROM opening
WINDOW w AS (PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime)
QUALIFY lead(dss_load_datetime) OVER w IS NULL AND total_price > 0
