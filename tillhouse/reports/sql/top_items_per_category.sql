SELECT
    sale_year, category, row_number() OVER (chart ORDER BY paid_total DESC, item_id)::INTEGER AS sales_rank,
    item_id, units, paid_total, paid_total / nullif(sum(paid_total) OVER chart, 0) AS category_share
FROM (
    SELECT
        sale_year, category, item_id, sum(quantity)::BIGINT AS units,
        coalesce(sum(paid_amount), 0)::DECIMAL(17, 2) AS paid_total
    FROM ${categorized_sales}
    WHERE sold_at IS NOT NULL
    GROUP BY ALL
)
WINDOW chart AS (PARTITION BY sale_year, category)
QUALIFY sales_rank <= 10
