WITH per_batch AS (
    SELECT (shop_code, order_id, line_no) AS line, (coalesce(line_status, ''), quantity, unit_price) AS state,
        dss_load_datetime, if(run_time = '2024-02-15', 1, 2) AS run_no
    FROM order_line
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, order_id, line_no, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), batch_steps AS (
    SELECT *, lag(state) OVER (PARTITION BY line ORDER BY dss_load_datetime) AS before FROM per_batch
), run_steps AS (
    SELECT *, lag(state) OVER (PARTITION BY line ORDER BY run_no) AS before
    FROM (SELECT line, run_no, last(state ORDER BY dss_load_datetime) AS state FROM per_batch GROUP BY ALL)
), per_run AS (
    SELECT run_no,
        (SELECT count(*) FROM batch_steps s WHERE s.run_no = r.run_no AND before IS NULL) AS new_keys,
        (SELECT count(before) FROM batch_steps s WHERE s.run_no = r.run_no AND state IS DISTINCT FROM before) AS closed,
        (SELECT count(before) FROM run_steps s WHERE s.run_no = r.run_no AND state IS DISTINCT FROM before) AS rewritten
    FROM (VALUES (1), (2)) r(run_no)
)
SELECT run_no, 'hub' AS target, new_keys AS inserted, 0 AS updated, 0 AS changed, 0 AS deleted FROM per_run
UNION ALL SELECT run_no, 'history', new_keys + closed, 0, closed, 0 FROM per_run
UNION ALL SELECT run_no, 'fact_upsert', new_keys, rewritten, 0, 0 FROM per_run
UNION ALL SELECT run_no, 'fact_replace', new_keys + rewritten, 0, 0, rewritten FROM per_run
