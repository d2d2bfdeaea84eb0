WITH per_batch AS (
    SELECT *, coalesce(segment, '') AS state
    FROM (SELECT 'old' AS build, * FROM shop_customer UNION ALL SELECT 'new', * FROM any_customer)
    QUALIFY row_number() OVER (
        PARTITION BY build, customer_id, dss_load_datetime ORDER BY source_rank, dss_sequence_no DESC) = 1
), opening AS (
    SELECT * FROM per_batch
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY build, customer_id ORDER BY dss_load_datetime)
), history AS (
    SELECT *, (row_number() OVER w)::INT AS version,
        (coalesce(lead(dss_load_datetime) OVER w - INTERVAL 1 MICROSECOND, '9999-12-31')).as_text() AS ended
    FROM opening
    WINDOW w AS (PARTITION BY build, customer_id ORDER BY dss_load_datetime)
)
SELECT customer_id, dss_load_datetime, o.version AS old_version, n.version AS new_version,
    o.segment AS old_segment, n.segment AS new_segment, o.ended AS old_end, n.ended AS new_end
FROM (SELECT * FROM history WHERE build = 'old') o
FULL JOIN (SELECT * FROM history WHERE build = 'new') n USING (customer_id, dss_load_datetime)
