WITH delivered AS (
    SELECT *, TIMESTAMP '2024-04-01' AS run_time FROM load_shop_customer
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2024-04-02' AS run_time FROM load_crm_customer
), offered AS (
    SELECT * FROM delivered WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, run_time ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
), written AS (
    SELECT * FROM offered
    QUALIFY dss_load_datetime IS DISTINCT FROM lag(dss_load_datetime) OVER (PARTITION BY customer_id ORDER BY run_time)
)
SELECT customer_id AS dim_customer_key, customer_id, full_name, city, segment, dss_load_datetime,
    min(run_time) OVER (PARTITION BY customer_id) AS dss_create_datetime, run_time AS dss_update_datetime
FROM written
QUALIFY run_time = max(run_time) OVER (PARTITION BY customer_id)
