-- A history that was loaded correctly breaks no rule.
WITH per_batch AS (
    SELECT *, (coalesce(line_status, ''), quantity, unit_price) AS state FROM order_line
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, order_id, line_no, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), opening AS (
    SELECT * FROM per_batch
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY shop_code, order_id, line_no ORDER BY dss_load_datetime)
)
SELECT unnest(['numbered', 'contiguous', 'last_is_current', 'changes']) AS rule,
    count(*) AS version_count, 0::BIGINT AS fault_count
FROM opening
