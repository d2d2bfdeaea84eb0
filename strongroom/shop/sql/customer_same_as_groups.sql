WITH RECURSIVE account AS (
    SELECT customer_id FROM load_shop_customer UNION SELECT unnest([customer_id, same_as_id]) FROM load_crm_customer
), edge AS (
    SELECT customer_id AS here, same_as_id AS there FROM load_crm_customer
    UNION SELECT same_as_id, customer_id FROM load_crm_customer
), reach AS (
    SELECT customer_id AS origin, customer_id FROM account WHERE customer_id IS NOT NULL
    UNION
    SELECT origin, there FROM reach JOIN edge ON here = customer_id WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY master_customer_id) AS group_size
FROM (SELECT customer_id, min(origin) AS master_customer_id FROM reach GROUP BY ALL)
