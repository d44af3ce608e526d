SELECT request_id, sales, outcome NOT IN ('no_customers', 'unknown_customer') AS accepted, outcome
FROM (
    SELECT DISTINCT request_id, coalesce(no_of_records, 10) AS sales, CASE
        WHEN create_new_customer THEN 'new_customers'
        WHEN customer_id IN (SELECT c_customer_sk FROM src_customer) THEN 'given_customer'
        WHEN customer_id IS NOT NULL THEN 'unknown_customer'
        WHEN (SELECT count(c_customer_sk) FROM src_customer) > 0 THEN 'any_customers'
        ELSE 'no_customers'
    END AS outcome
    FROM sale_requests
    WHERE receipt_json IS NULL AND sales > 0
)
