WITH counted AS (
    SELECT * FROM stock WHERE displayable_quantity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shop_code, sku, dss_event_datetime ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
)
SELECT o.shop_code, o.sku, min(o.dss_event_datetime) AS out_from, back.dss_event_datetime AS back_at,
    back.displayable_quantity AS restocked_quantity, count(*) AS report_count
FROM (SELECT * FROM counted WHERE displayable_quantity <= 0) o
ASOF LEFT JOIN (SELECT * FROM counted WHERE displayable_quantity > 0) back
    ON back.shop_code = o.shop_code AND back.sku = o.sku AND o.dss_event_datetime < back.dss_event_datetime
GROUP BY ALL
