WITH shifted AS (
    SELECT * REPLACE (dss_load_datetime + to_microseconds(dss_sequence_no) AS dss_load_datetime) FROM web_request
), first_run AS (
    SELECT * FROM shifted WHERE run_time = '2024-02-15'
), delta AS (
    SELECT 1 AS run_no, * FROM first_run
    UNION ALL
    SELECT 2, * FROM shifted
    WHERE dss_load_datetime > (SELECT coalesce(max(dss_load_datetime), '0001-01-01') FROM first_run)
)
SELECT run_no, concat_ws('||', shop_code, sid, request_id).hashed() AS hub_request,
    shop_code, sid AS session_id, request_id, times, referrer, url, search_engine,
    dss_load_datetime, dss_record_source,
    concat(referrer, '||', search_engine, '||', times.as_text() || '0', '||', url).hashed() AS dss_change_hash,
    if(run_no = 1, '2024-02-15', '2024-04-01')::TIMESTAMP AS dss_create_datetime
FROM delta
QUALIFY row_number() OVER (
    PARTITION BY run_no, shop_code, sid, request_id ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
