WITH request AS (
    SELECT * FROM web_request WHERE shop_code <> '-1' AND -1 NOT IN (sid, request_id)
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
), placed AS (
    SELECT shop_code, sid, request_id, total_price, true AS has_order FROM request_order
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
)
SELECT shop_code, sid, min(times) AS started_at, max(times) AS ended_at,
    first(url ORDER BY times NULLS LAST, request_id) AS entry_url,
    first(search_engine ORDER BY times NULLS LAST, request_id) AS search_engine,
    count(*) AS request_count, count(has_order) AS order_count, coalesce(sum(total_price), 0) AS order_value
FROM request LEFT JOIN placed USING (shop_code, sid, request_id)
GROUP BY ALL
