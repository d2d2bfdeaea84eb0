SELECT DISTINCT concat_ws('||', shop_code, sid).hashed() AS hub_session_key,
    concat_ws('||', shop_code, sid, request_id).hashed() AS hub_request,
    shop_code, sid AS session_id, request_id, dss_load_datetime, dss_sequence_no,
    concat(referrer, '||', search_engine, '||', times.as_text() || '0', '||', url).hashed() AS dss_change_hash
FROM web_request
