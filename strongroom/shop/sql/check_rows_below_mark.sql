WITH target AS (
    SELECT * FROM shop_customer WHERE dss_load_datetime < '2024-02-15'
), offered AS (
    SELECT DISTINCT *, (SELECT coalesce(max(dss_load_datetime), '0001-01-01') FROM target) AS mark FROM crm_customer
)
SELECT customer_id,
    count(*) FILTER (dss_load_datetime <= mark) AS skipped_by_stage,
    count(*) FILTER (dss_load_datetime < mark) AS skipped_by_history,
    count(*) FILTER (dss_load_datetime > mark) AS passed,
    passed = 0 AND customer_id NOT IN (SELECT customer_id FROM target) AS is_lost
FROM offered
GROUP BY customer_id
HAVING skipped_by_stage > 0
