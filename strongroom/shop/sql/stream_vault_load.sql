WITH keyed AS (
    SELECT concat_ws('||', shop_code, sid, request_id) AS hub_request,
        concat_ws('||', shop_code, order_id) AS hub_order,
        concat_ws('||', shop_code, sid, request_id, order_id) AS link_request_order,
        hub_order AS sat_order,
        total_price AS price, dss_load_datetime, dss_sequence_no, dss_record_source
    FROM request_order
), per_batch AS (
    SELECT target, key_text.hashed() AS hash_key, dss_load_datetime, dss_record_source,
        if(target = 'sat_order', price, NULL) AS total_price
    FROM keyed UNPIVOT (key_text FOR target IN (hub_request, hub_order, link_request_order, sat_order))
    QUALIFY row_number() OVER (PARTITION BY target, key_text, dss_load_datetime ORDER BY dss_sequence_no) = 1
)
SELECT * FROM per_batch
QUALIFY [total_price] IS DISTINCT FROM
    lag([total_price]) OVER (PARTITION BY target, hash_key ORDER BY dss_load_datetime)
