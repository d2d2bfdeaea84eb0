WITH per_batch AS (
    SELECT *, (city, segment) AS state FROM shop_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), opening AS (
    SELECT * FROM per_batch
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY dss_load_datetime)
)
SELECT customer_id, city, segment, email,
    dss_load_datetime.as_text() AS dss_start_datetime,
    (coalesce(lead(dss_load_datetime) OVER w - INTERVAL 1 MICROSECOND, '9999-12-31')).as_text() AS dss_end_datetime,
    if(lead(dss_load_datetime) OVER w IS NULL, 'Y', 'N') AS dss_current_flag,
    (row_number() OVER w)::INT AS dss_version
FROM opening
WINDOW w AS (PARTITION BY customer_id ORDER BY dss_load_datetime)
