SELECT concat_ws('||', shop_code, sid).hashed() AS hub_session_key, shop_code, sid, dss_load_datetime, dss_record_source
FROM web_request
QUALIFY row_number() OVER (PARTITION BY shop_code, sid ORDER BY dss_load_datetime, dss_sequence_no) = 1
