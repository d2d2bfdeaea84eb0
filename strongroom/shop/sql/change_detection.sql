WITH per_run AS (
    SELECT *, concat(referrer, '||', search_engine, '||', times.as_text() || '0', '||', url).hashed() AS hash
    FROM web_request
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, sid, request_id, run_time ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
)
SELECT shop_code, sid, request_id,
    max(hash) FILTER (run_time = '2024-02-15') AS stored_hash,
    max(hash) FILTER (run_time = '2024-04-01') AS incoming_hash,
    CASE
        WHEN stored_hash IS NULL THEN 'new'
        WHEN incoming_hash IS NULL THEN 'absent'
        WHEN stored_hash <> incoming_hash THEN 'changed'
        ELSE 'unchanged'
    END AS change_kind
FROM per_run
GROUP BY shop_code, sid, request_id
