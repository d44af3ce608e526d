SELECT
    *,
    (10 * (rank() OVER (ORDER BY paid_total DESC, customer_id) - 1) // count(*) OVER () + 1)::INTEGER AS value_decile
FROM (
    SELECT
        customer_id, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
        count(DISTINCT ticket_number) AS ticket_count, count(DISTINCT store_id) AS store_count,
        coalesce(sum(paid_amount), 0)::DECIMAL(17, 2) AS paid_total
    FROM (SELECT DISTINCT customer_id FROM ${silver_customer}) LEFT JOIN ${gold_fact_store_sales} USING (customer_id)
    GROUP BY ALL
)
