WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY dss_load_datetime DESC, source_rank, dss_sequence_no DESC) AS place
    FROM (
        SELECT *, 1 AS source_rank FROM load_shop_customer
        UNION ALL BY NAME SELECT *, 2 AS source_rank FROM load_crm_customer
    )
    WHERE customer_id IS NOT NULL
)
SELECT customer_id,
    arg_min(full_name, place) FILTER (trim(full_name, ' ') <> '') AS full_name,
    arg_min(email, place) FILTER (trim(email, ' ') <> '') AS email,
    arg_min(city, place) FILTER (trim(city, ' ') <> '') AS city,
    arg_min(segment, place) FILTER (trim(segment, ' ') <> '') AS segment,
    arg_min(birth_date, place) FILTER (birth_date IS NOT NULL) AS birth_date,
    arg_min(dss_record_source, place) FILTER (trim(email, ' ') <> '') AS email_source,
    max(dss_load_datetime) AS dss_load_datetime,
    count(DISTINCT source_rank)::INT AS source_count
FROM ranked
GROUP BY customer_id
