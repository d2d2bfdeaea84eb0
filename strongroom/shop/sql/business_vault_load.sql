WITH runs AS (
    SELECT unnest(['2024-02-15', '2024-04-01']::TIMESTAMP[]) AS run
), placed AS (
    SELECT *, concat_ws('||', shop_code, order_id) AS order_key FROM request_order JOIN runs ON run_time <= run
    QUALIFY row_number() OVER (PARTITION BY run, order_key ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
), lines AS (
    SELECT *, concat_ws('||', shop_code, order_id) AS order_key FROM order_line JOIN runs ON run_time <= run
    QUALIFY row_number() OVER (PARTITION BY run, order_key ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
), sales AS (
    SELECT run, order_key, concat_ws('||', order_key, coalesce(sid, -1), coalesce(customer_id, -1)) AS link_key,
        greatest(placed.dss_load_datetime, lines.dss_load_datetime) AS dss_load_datetime,
        total_price, coalesce(times, order_datetime) AS ordered_at, concat(total_price, '/', ordered_at) AS state
    FROM placed FULL JOIN lines USING (run, order_key)
)
SELECT 'link_sale' AS target, link_key.hashed() AS hash_key, dss_load_datetime,
    NULL::DECIMAL(18, 2) AS total_price, NULL::TIMESTAMP AS ordered_at
FROM sales QUALIFY row_number() OVER (PARTITION BY link_key ORDER BY run) = 1
UNION ALL
SELECT 'sat_sale', order_key.hashed(), dss_load_datetime, total_price, ordered_at
FROM sales QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_key ORDER BY run)
