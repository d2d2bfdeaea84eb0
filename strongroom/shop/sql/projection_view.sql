SELECT DISTINCT shop_code, sid AS session_id, lower(trim(search_engine, ' ')) AS engine,
    times::DATE AS entry_date, url AS entry_url, TIMESTAMP '2024-04-01' AS dss_create_datetime
FROM load_web_request
WHERE trim(search_engine, ' ') <> ''
