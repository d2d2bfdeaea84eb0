WITH per_batch AS (
    SELECT * FROM load_shop_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), dated AS (
    SELECT customer_id, segment,
        if(row_number() OVER (PARTITION BY customer_id ORDER BY dss_load_datetime) = 1, '0001-01-01', dss_load_datetime)
            AS since
    FROM per_batch
)
SELECT c.segment, count(*) AS line_count, coalesce(sum(l.quantity * l.unit_price::DECIMAL(28, 2)), 0) AS revenue
FROM latest_line l ASOF LEFT JOIN dated c ON c.customer_id = l.customer_id AND l.order_datetime >= c.since
GROUP BY ALL
