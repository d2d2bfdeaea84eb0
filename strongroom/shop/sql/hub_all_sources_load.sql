WITH sighting AS (
    SELECT *, 1 AS source_rank FROM product
    UNION ALL BY NAME SELECT *, 2 AS source_rank FROM assortment
    UNION ALL BY NAME SELECT *, 3 AS source_rank FROM stock
    UNION ALL BY NAME SELECT *, 4 AS source_rank FROM supply
    UNION ALL BY NAME SELECT *, 5 AS source_rank FROM price_feed
    UNION ALL BY NAME SELECT *, 6 AS source_rank FROM order_line
)
SELECT concat_ws('||', shop_code, sku).hashed() AS hub_product_key, shop_code, sku, dss_load_datetime, dss_record_source
FROM sighting
QUALIFY row_number() OVER (PARTITION BY shop_code, sku ORDER BY dss_load_datetime, source_rank, dss_sequence_no) = 1
