SELECT
    store_id, ss_sold_date, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    coalesce(sum(paid_amount), 0)::DECIMAL(17, 2) AS paid_total
FROM ${merge_silver_store_sales}
WHERE NOT is_deleted
GROUP BY ALL
