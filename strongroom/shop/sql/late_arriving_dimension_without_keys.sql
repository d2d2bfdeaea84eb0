WITH delivered AS (
    SELECT customer_id, last(segment ORDER BY dss_load_datetime, dss_sequence_no) AS last_segment,
        if(min(dss_load_datetime) < '2024-02-15', '2024-02-15', '2024-04-01')::TIMESTAMP AS delivered_in
    FROM load_shop_customer WHERE customer_id IS NOT NULL GROUP BY customer_id
), ordering AS (
    SELECT customer_id, min(run_time) AS ordered_in, count(*) AS lines
    FROM order_line WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id,
    CASE
        WHEN delivered_in IS NULL THEN 'placeholder'
        WHEN ordered_in < delivered_in THEN 'completed'
        ELSE 'delivered'
    END AS member_state,
    nullif(last_segment, '') AS segment,
    least(delivered_in, ordered_in) AS dss_create_datetime,
    coalesce(lines, 0) AS fact_rows
FROM delivered FULL JOIN ordering USING (customer_id)
