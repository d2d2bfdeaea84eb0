-- Each step of the recursion is the whole satellite after one more week.
WITH RECURSIVE dated AS (
    SELECT DISTINCT * EXCLUDE (dss_record_source), date_trunc('week', dss_load_datetime)::DATE AS run_week FROM stock
), report AS (
    SELECT *, dense_rank() OVER (ORDER BY run_week) AS run_no FROM dated
), satellite AS (
    SELECT 0::BIGINT AS runs_done, list(report) FILTER (false) AS stored FROM report
    UNION ALL (
        WITH candidate AS (
            SELECT unnest(stored, recursive := true) FROM satellite
            UNION ALL
            SELECT * FROM report WHERE run_no = (SELECT runs_done + 1 FROM satellite)
        ), by_load AS (
            SELECT * FROM candidate
            QUALIFY row_number() OVER (PARTITION BY shop_code, sku, dss_load_datetime ORDER BY dss_sequence_no) = 1
        ), by_event AS (
            SELECT * FROM candidate
            QUALIFY row_number() OVER (
                PARTITION BY shop_code, sku, dss_event_datetime ORDER BY dss_load_datetime, dss_sequence_no) = 1
        ), kept AS (
            SELECT * FROM candidate WHERE run_no <= (SELECT runs_done FROM satellite)
            UNION
            SELECT * FROM by_load
            QUALIFY [displayable_quantity] IS DISTINCT FROM
                lag([displayable_quantity]) OVER (PARTITION BY shop_code, sku ORDER BY dss_load_datetime)
            UNION
            SELECT * FROM by_event
            QUALIFY [displayable_quantity] IS DISTINCT FROM
                lag([displayable_quantity]) OVER (PARTITION BY shop_code, sku ORDER BY dss_event_datetime)
        )
        SELECT runs_done + 1, (SELECT list(kept) FROM kept) FROM satellite
        WHERE runs_done < (SELECT max(run_no) FROM report)
    )
)
SELECT * EXCLUDE (run_no)
FROM (SELECT unnest(stored, recursive := true) FROM satellite WHERE runs_done = (SELECT max(run_no) FROM report))
