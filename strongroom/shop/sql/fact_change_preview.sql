WITH per_run AS (
    SELECT * FROM request_order
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, order_id, run_time ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
)
SELECT shop_code, order_id, total_price, dss_load_datetime, if(row_number() OVER w = 1, 'insert', 'update') AS action
FROM per_run
WINDOW w AS (PARTITION BY shop_code, order_id ORDER BY run_time)
QUALIFY run_time = '2024-04-01' AND [total_price] IS DISTINCT FROM lag([total_price]) OVER w
