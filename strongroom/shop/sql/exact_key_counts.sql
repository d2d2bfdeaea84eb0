WITH keyed AS (
    SELECT dss_load_datetime::DATE AS load_date, unnest(['session', 'request']) AS hub,
        unnest([(shop_code, sid, 0), (shop_code, sid, request_id)]) AS key
    FROM web_request
)
SELECT hub, load_date, count(*) AS row_count, count(DISTINCT key) AS day_keys,
    (SELECT count(DISTINCT key) FROM keyed p WHERE p.hub = k.hub AND p.load_date <= k.load_date) AS total_keys
FROM keyed k
GROUP BY hub, load_date
