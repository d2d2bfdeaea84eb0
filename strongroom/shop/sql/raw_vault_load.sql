WITH keyed AS (
    -- Each target's parts to hash, and what tells its rows apart.
    SELECT {'parts': [shop_code, order_id], 'identity': [shop_code, order_id]} AS hub_order,
        {'parts': [concat(customer_key)], 'identity': [concat(customer_key)]} AS hub_customer,
        {'parts': [shop_code, sku], 'identity': [shop_code, sku]} AS hub_product,
        [shop_code, order_id, concat(line_no), concat(customer_key), sku] AS line_parts,
        {'parts': line_parts,
            'identity': [shop_code || '||' || order_id, concat(customer_key), shop_code || '||' || sku]} AS link_line,
        {'parts': line_parts, 'identity': ['']} AS sat_line,
        concat(line_status, '||', quantity, '||', unit_price).hashed() AS line_hash,
        dss_load_datetime, dss_sequence_no, dss_record_source
    FROM order_line
), per_batch AS (
    SELECT target, array_to_string(key.parts, '||').hashed() AS hash_key, key.identity AS identity, dss_load_datetime,
        dss_record_source, if(target = 'sat_line', line_hash, NULL) AS dss_change_hash
    FROM keyed UNPIVOT (key FOR target IN (hub_order, hub_customer, hub_product, link_line, sat_line))
    QUALIFY row_number() OVER (PARTITION BY target, hash_key, identity, dss_load_datetime ORDER BY dss_sequence_no) = 1
)
SELECT * EXCLUDE (identity) FROM per_batch
WINDOW w AS (PARTITION BY target, hash_key, identity ORDER BY dss_load_datetime)
QUALIFY row_number() OVER w = 1 OR dss_change_hash <> lag(dss_change_hash) OVER w
