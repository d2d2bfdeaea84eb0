WITH staged AS (
    SELECT concat_ws('||', shop_code, sid).hashed() AS hub_session_key, search_engine, url,
        dss_load_datetime + to_microseconds(dss_sequence_no) AS dss_load_datetime, dss_sequence_no, dss_record_source,
        concat(search_engine, '||', url).hashed() AS dss_change_hash
    FROM web_request
), per_time AS (
    SELECT * EXCLUDE (dss_sequence_no) FROM staged
    QUALIFY row_number() OVER (PARTITION BY hub_session_key, dss_load_datetime ORDER BY dss_sequence_no) = 1
)
SELECT *, dss_load_datetime AS dss_start_datetime,
    if(dss_load_datetime < '2024-02-15', '2024-02-15', '2024-04-01')::TIMESTAMP AS dss_create_datetime
FROM per_time
QUALIFY dss_change_hash IS DISTINCT FROM
    lag(dss_change_hash) OVER (PARTITION BY hub_session_key ORDER BY dss_load_datetime)
