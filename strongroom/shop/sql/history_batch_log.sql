WITH per_batch AS (
    SELECT *, (coalesce(line_status, ''), quantity, unit_price) AS state FROM order_line
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, order_id, line_no, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), steps AS (
    SELECT *, lag(state) OVER (PARTITION BY shop_code, order_id, line_no ORDER BY dss_load_datetime) AS before
    FROM per_batch
), batches AS (
    SELECT dss_load_datetime, count(*) AS offered,
        count(before) FILTER (state IS DISTINCT FROM before) AS changed,
        count(*) FILTER (state IS DISTINCT FROM before) AS inserted
    FROM steps
    GROUP BY ALL
)
SELECT (row_number() OVER w)::INT AS batch_no, *,
    (sum(inserted) OVER w)::BIGINT AS stored_rows, (sum(inserted - changed) OVER w)::BIGINT AS current_rows
FROM batches
WINDOW w AS (ORDER BY dss_load_datetime)
