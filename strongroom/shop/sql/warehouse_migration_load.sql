WITH staged AS (
    SELECT shop_code, sid, request_id, dss_load_datetime, total_price, run_time,
        coalesce(times, dss_load_datetime) AS created
    FROM request_order
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, sid, request_id, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), changes AS (
    SELECT * FROM staged
    WINDOW w AS (PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime)
    QUALIFY row_number() OVER w = 1 OR total_price IS DISTINCT FROM lag(total_price) OVER w
), last_of_run AS (
    SELECT * FROM staged
    QUALIFY row_number() OVER (PARTITION BY shop_code, sid, request_id, run_time ORDER BY dss_load_datetime DESC) = 1
), written AS (
    SELECT *, row_number() OVER w = 1 AS is_insert, first(created) OVER w AS first_created FROM last_of_run
    WINDOW w AS (PARTITION BY shop_code, sid, request_id ORDER BY run_time)
    QUALIFY is_insert OR total_price IS DISTINCT FROM lag(total_price) OVER w
), overwritten AS (
    SELECT * FROM written QUALIFY row_number() OVER (PARTITION BY shop_code, sid, request_id ORDER BY run_time DESC) = 1
)
SELECT 'hub' AS target, shop_code, sid, request_id, dss_load_datetime, NULL::DECIMAL(18, 2) AS total_price,
    created AS dss_create_datetime, dss_load_datetime AS dss_update_datetime
FROM staged QUALIFY row_number() OVER (PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime) = 1
UNION ALL
SELECT 'satellite', shop_code, sid, request_id, dss_load_datetime, total_price, created, dss_load_datetime FROM changes
UNION ALL
SELECT 'history', shop_code, sid, request_id, dss_load_datetime, total_price, created,
    lead(run_time, 1, dss_load_datetime) OVER (PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime)
FROM changes
UNION ALL
SELECT unnest(['dimension', 'fact']), shop_code, sid, request_id, dss_load_datetime, total_price, first_created,
    if(is_insert, dss_load_datetime, run_time)
FROM overwritten
