WITH offered AS (
    SELECT *, (times, total_price) AS state FROM request_order
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, order_id, run_time ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
), written AS (
    SELECT * FROM offered
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY shop_code, order_id ORDER BY run_time)
)
SELECT shop_code, order_id, times, total_price, dss_load_datetime, run_time AS dss_create_datetime
FROM written
QUALIFY run_time = max(run_time) OVER (PARTITION BY shop_code, order_id)
