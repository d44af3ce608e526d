WITH parents AS (
    SELECT 'customer' AS entity, customer_id AS parent_id FROM ${merge_silver_customer}
    UNION ALL SELECT 'item', item_id FROM ${merge_silver_item}
    UNION ALL SELECT 'store', store_id FROM ${merge_silver_store}
),
needs AS (
    SELECT
        unnest(['customer', 'item', 'store']) AS entity,
        unnest([customer_id, item_id, store_id]) AS parent_id,
        paid_amount
    FROM ${merge_silver_store_sales}
    WHERE NOT is_deleted
)
SELECT entity, parent_id, count(*) AS line_count, coalesce(sum(paid_amount), 0)::DECIMAL(17, 2) AS paid_total
FROM needs ANTI JOIN parents USING (entity, parent_id)
GROUP BY ALL
