WITH texts AS (
    SELECT DISTINCT shop_code, sku, dss_load_datetime, dss_sequence_no, trim(valid_from, ' ') AS first_text,
        coalesce(nullif(trim(valid_to, ' '), ''), '9999-12-31') AS last_text
    FROM price_feed
), period AS (
    SELECT *, try_cast(first_text AS DATE) AS valid_from, try_cast(last_text AS DATE) AS valid_to FROM texts
    WHERE first_text ~ '^\d{4}-\d\d-\d\d$' AND last_text ~ '^\d{4}-\d\d-\d\d$'
        AND least(first_text, last_text) >= '0001'
), forward AS (
    SELECT *, max(valid_to) OVER (
        PARTITION BY shop_code, sku ORDER BY valid_from, dss_load_datetime, dss_sequence_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM period
    WHERE valid_from <= valid_to
)
SELECT shop_code, sku, dss_load_datetime, dss_sequence_no, valid_from,
    if(valid_from <= covered, 'overlap', 'gap') AS finding,
    if(valid_from <= covered, least(valid_to, covered) - valid_from + 1, valid_from - covered - 1)::INT AS day_count
FROM forward
WHERE valid_from - covered <> 1
UNION ALL
SELECT shop_code, sku, dss_load_datetime, dss_sequence_no, valid_from, 'inverted', NULL
FROM period
WHERE valid_to < valid_from
