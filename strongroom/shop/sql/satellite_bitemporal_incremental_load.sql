WITH staged AS (
    SELECT DISTINCT concat_ws('||', shop_code, sku).hashed() AS hub_product_key, displayable_quantity,
        dss_event_datetime, dss_load_datetime, dss_sequence_no
    FROM stock
), on_axis AS (
    SELECT *, [displayable_quantity] AS state, unnest(['load', 'event']) AS axis,
        unnest([dss_load_datetime, dss_event_datetime]) AS time
    FROM staged
), first_run AS (
    SELECT DISTINCT dss_load_datetime, dss_sequence_no FROM (
        SELECT * FROM on_axis WHERE dss_load_datetime < '2024-02-15'
        QUALIFY row_number() OVER (
            PARTITION BY hub_product_key, axis, time ORDER BY dss_load_datetime, dss_sequence_no) = 1
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY hub_product_key, axis ORDER BY time)
), second_run AS (
    SELECT DISTINCT dss_load_datetime, dss_sequence_no FROM (
        SELECT * FROM on_axis
        WHERE dss_load_datetime >= '2024-02-15' OR (dss_load_datetime, dss_sequence_no) IN (SELECT * FROM first_run)
        QUALIFY row_number() OVER (
            PARTITION BY hub_product_key, axis, time ORDER BY dss_load_datetime, dss_sequence_no) = 1
    )
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY hub_product_key, axis ORDER BY time)
)
SELECT *,
    (row_number() OVER (PARTITION BY hub_product_key ORDER BY dss_load_datetime, dss_sequence_no))::INT AS dss_version
FROM staged
SEMI JOIN (SELECT * FROM first_run UNION SELECT * FROM second_run) USING (dss_load_datetime, dss_sequence_no)
