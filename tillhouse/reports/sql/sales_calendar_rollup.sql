SELECT
    CASE grouping(sale_year, sale_month, category)
        WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total'
    END AS rollup_level,
    sale_year, sale_month, category,
    count(*) AS line_count,
    count(DISTINCT ticket_number) AS ticket_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(paid_amount), 0)::DECIMAL(17, 2) AS paid_total,
    coalesce(sum(coupon_amt), 0)::DECIMAL(17, 2) AS coupon_total
FROM ${categorized_sales}
GROUP BY ROLLUP (sale_year, sale_month, category)
