WITH per_batch AS (
    SELECT *, (coalesce(line_status, ''), quantity, unit_price) AS state FROM order_line
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, order_id, line_no, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), opening AS (
    SELECT * FROM per_batch
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY shop_code, order_id, line_no ORDER BY dss_load_datetime)
)
SELECT shop_code, order_id, line_no, line_status, quantity, unit_price, dss_load_datetime,
    (if(row_number() OVER w = 1, '0001-01-01', dss_load_datetime)).as_text() AS dss_start_datetime,
    (coalesce(lead(dss_load_datetime) OVER w - INTERVAL 1 MICROSECOND, '9999-12-31')).as_text() AS dss_end_datetime,
    if(lead(dss_load_datetime) OVER w IS NULL, 'Y', 'N') AS dss_current_flag,
    (row_number() OVER w)::INT AS dss_version
FROM opening
WINDOW w AS (PARTITION BY shop_code, order_id, line_no ORDER BY dss_load_datetime)
