SELECT if(source_rank = 1, 'load_shop_customer', 'load_crm_customer') AS source_table,
    concat(customer_id).hashed() AS hub_customer_key,
    customer_id, full_name, email, city, segment, birth_date, newsletter, dss_load_datetime, dss_record_source,
    concat(birth_date, '||', city, '||', email, '||', full_name, '||', newsletter::INT, '||', segment).hashed()
        AS dss_change_hash
FROM any_customer
QUALIFY row_number() OVER (
    PARTITION BY source_rank, customer_id ORDER BY dss_load_datetime DESC, dss_sequence_no DESC) = 1
