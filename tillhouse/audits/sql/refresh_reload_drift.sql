WITH lines AS (
    SELECT
        *,
        customer_id IN (SELECT customer_id FROM ${merge_silver_customer} WHERE NOT is_deleted)
        AND item_id IN (SELECT item_id FROM ${merge_silver_item} WHERE NOT is_deleted)
        AND store_id IN (SELECT store_id FROM ${merge_silver_store} WHERE NOT is_deleted) AS is_rebuilt
    FROM ${merge_fact_store_sales}
)
SELECT
    store_id, sale_year, sale_month, count(*) AS kept_lines, count(*) FILTER (is_rebuilt) AS rebuilt_lines,
    coalesce(sum(paid_amount), 0)::DECIMAL(17, 2) AS kept_paid,
    coalesce(sum(paid_amount) FILTER (is_rebuilt), 0)::DECIMAL(17, 2) AS rebuilt_paid
FROM lines
GROUP BY ALL
HAVING kept_lines <> rebuilt_lines
