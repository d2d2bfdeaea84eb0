WITH per_batch AS (
    SELECT *, (order_id, times, total_price) AS state FROM request_order
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, sid, request_id, dss_load_datetime ORDER BY dss_sequence_no DESC) = 1
), history AS (
    SELECT *, dss_load_datetime + to_microseconds(dss_sequence_no) AS shifted FROM per_batch
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY shop_code, sid, request_id ORDER BY dss_load_datetime)
), restaged AS (
    SELECT * FROM history
    QUALIFY row_number() OVER (PARTITION BY shop_code, order_id, shifted ORDER BY dss_sequence_no) = 1
), satellite AS (
    SELECT * FROM restaged
    QUALIFY [total_price] IS DISTINCT FROM lag([total_price]) OVER (PARTITION BY shop_code, order_id ORDER BY shifted)
)
SELECT shop_code, order_id, last(total_price ORDER BY shifted) AS total_price,
    max(shifted) AS changed_at, min(shifted) AS first_seen, count(*) AS versions
FROM satellite
GROUP BY ALL
