WITH daily AS (
    SELECT
        store_id, sold_at::DATE AS sale_date, count(DISTINCT ticket_number) AS ticket_count,
        coalesce(sum(paid_amount), 0)::DECIMAL(17, 2) AS paid_total
    FROM ${gold_fact_store_sales}
    WHERE sold_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.*,
    sum(past.paid_total) FILTER (past.sale_date > today.sale_date - 7)::DECIMAL(17, 2) AS paid_7_days,
    sum(past.paid_total) FILTER (year(past.sale_date) = year(today.sale_date))::DECIMAL(17, 2) AS paid_year_to_date,
    max(past.paid_total) FILTER (past.sale_date = today.sale_date - 364) AS paid_year_ago
FROM daily today JOIN daily past ON past.store_id = today.store_id AND past.sale_date <= today.sale_date
GROUP BY ALL
