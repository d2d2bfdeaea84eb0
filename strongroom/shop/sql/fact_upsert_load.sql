WITH offered AS (
    SELECT *, (customer_id, coalesce(line_status, ''), quantity, unit_price) AS state FROM order_line
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, order_id, line_no, run_time ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
), written AS (
    SELECT * FROM offered
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY shop_code, order_id, line_no ORDER BY run_time)
)
SELECT shop_code, order_id, line_no, customer_id, line_status, quantity, unit_price, dss_load_datetime,
    min(run_time) OVER w AS dss_create_datetime, run_time AS dss_update_datetime
FROM written
WINDOW w AS (PARTITION BY shop_code, order_id, line_no)
QUALIFY run_time = max(run_time) OVER w
