WITH per_day AS (
    SELECT *, dss_event_datetime::DATE AS event_date,
        unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM (SELECT DISTINCT * FROM stock)
)
SELECT shop_code, sku, snapshot_date,
    last(displayable_quantity ORDER BY dss_event_datetime, dss_load_datetime, dss_sequence_no) AS closing_quantity,
    min(snapshot_date - event_date)::INT AS days_since_report,
    count(*) FILTER (event_date = snapshot_date) AS report_count
FROM per_day
WHERE event_date <= snapshot_date
GROUP BY ALL
