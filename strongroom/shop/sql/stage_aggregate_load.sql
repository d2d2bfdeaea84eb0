SELECT shop_code, sid, times::DATE AS request_date,
    count(*) AS landed_rows, count(DISTINCT raw_request_id) AS requests, count(DISTINCT url) AS urls,
    min(times) AS first_times, max(times) AS last_times, max(dss_load_datetime) AS dss_load_datetime
FROM web_request
WHERE times IS NOT NULL
GROUP BY ALL
