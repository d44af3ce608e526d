SELECT
    store_id, isodow(sold_at)::INTEGER AS sale_weekday, sale_hour,
    count(DISTINCT ticket_number) AS ticket_count,
    count(*) AS line_count,
    coalesce(sum(paid_amount), 0)::DECIMAL(17, 2) AS paid_total,
    count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS line_share
FROM ${gold_fact_store_sales}
WHERE sold_at IS NOT NULL
GROUP BY 1, 2, 3
