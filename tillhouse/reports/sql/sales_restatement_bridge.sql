WITH sides AS (
    SELECT *, -1 AS side FROM ${gold_fact_store_sales} UNION ALL SELECT *, 1 FROM ${merge_fact_store_sales}
),
explained AS (
    SELECT *, coalesce(paid_amount, 0) AS paid, CASE
        WHEN ticket_number IS NULL OR min(side) OVER line = 1 THEN 'added'
        WHEN max(side) OVER line = -1 THEN 'removed'
        WHEN count(DISTINCT side) OVER line_in_group = 2 THEN 'corrected'
        ELSE 'moved'
    END AS cause
    FROM sides
    WINDOW
        line AS (PARTITION BY ticket_number, item_id),
        line_in_group AS (PARTITION BY ticket_number, item_id, store_id, sale_year, sale_month)
)
SELECT
    store_id, sale_year, sale_month,
    sum(if(side = -1, paid, 0))::DECIMAL(17, 2) AS loaded_paid,
    sum(if(cause = 'added', side * paid, 0))::DECIMAL(17, 2) AS added_paid,
    sum(if(cause = 'removed', side * paid, 0))::DECIMAL(17, 2) AS removed_paid,
    sum(if(cause = 'moved', side * paid, 0))::DECIMAL(17, 2) AS moved_paid,
    sum(if(cause = 'corrected', side * paid, 0))::DECIMAL(17, 2) AS corrected_paid,
    sum(if(side = 1, paid, 0))::DECIMAL(17, 2) AS final_paid
FROM explained
GROUP BY ALL
