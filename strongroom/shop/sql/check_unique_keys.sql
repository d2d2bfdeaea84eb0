SELECT shop_code, sid, request_id, count(*) AS row_count,
    count(DISTINCT (dss_load_datetime, dss_sequence_no)) AS delivery_count,
    count(DISTINCT dss_load_datetime) AS batch_count,
    count(DISTINCT (times, referrer, url, search_engine)) AS payload_count,
    max(rows_in_batch) > 1 AS clash_in_batch
FROM (
    SELECT *, count(*) OVER (PARTITION BY shop_code, sid, request_id, dss_load_datetime) AS rows_in_batch
    FROM web_request
)
GROUP BY ALL
HAVING count(*) > 1
