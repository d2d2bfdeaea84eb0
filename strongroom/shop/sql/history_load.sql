WITH per_batch AS (
    SELECT *, (times, coalesce(raw_order_id, ''), total_price) AS state FROM request_order
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, sid, request_id, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), opening AS (
    SELECT * FROM per_batch
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime)
)
SELECT shop_code, sid, request_id, times, raw_order_id AS order_id, total_price,
    dss_load_datetime, dss_sequence_no, dss_record_source,
    (if(row_number() OVER w = 1, '0001-01-01', dss_load_datetime)).as_text() AS dss_start_datetime,
    (coalesce(lead(dss_load_datetime) OVER w - INTERVAL 1 MICROSECOND, '9999-12-31')).as_text() AS dss_end_datetime,
    if(lead(dss_load_datetime) OVER w IS NULL, 'Y', 'N') AS dss_current_flag,
    (row_number() OVER w)::INT AS dss_version,
    run_time AS dss_create_datetime,
    coalesce(lead(run_time) OVER w, run_time) AS dss_update_datetime
FROM opening
WINDOW w AS (PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime)
