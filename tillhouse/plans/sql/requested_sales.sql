-- One row per sale that the waiting requests are granted. customer_id is null where it is left to chance.
WITH granted AS (
    SELECT DISTINCT
        request_id, requested_at, customer_id,
        coalesce(no_of_records, 10) AS wanted, create_new_customer IS TRUE AS is_new
    FROM sale_requests
    WHERE receipt_json IS NULL AND (
        create_new_customer OR EXISTS (FROM src_customer WHERE c_customer_sk = coalesce(customer_id, c_customer_sk))
    )
)
SELECT
    (SELECT coalesce(max(ss_ticket_number), 0) FROM src_store_sales) + count(*) OVER so_far AS ticket_id,
    request_id,
    is_new AS create_new_customer,
    if(
        is_new,
        (SELECT coalesce(max(c_customer_sk), 0) FROM src_customer) + count(*) FILTER (is_new) OVER so_far,
        customer_id
    ) AS customer_id,
    requested_at
FROM (SELECT *, unnest(range(wanted)) AS sale FROM granted)
WINDOW so_far AS (ORDER BY request_id, sale)
