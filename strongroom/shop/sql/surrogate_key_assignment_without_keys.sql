SELECT DISTINCT 1 AS run_no, shop_code, sid FROM web_request WHERE run_time = '2024-02-15'
UNION ALL
SELECT DISTINCT 2, shop_code, sid FROM web_request
