WITH images AS (
    SELECT 'customer' AS entity, [customer_id] AS row_key, batch_ts, is_deleted FROM ${customer_images}
    UNION ALL SELECT 'item', [item_id], batch_ts, is_deleted FROM ${item_images}
    UNION ALL SELECT 'store', [store_id], batch_ts, is_deleted FROM ${store_images}
    UNION ALL SELECT 'store_sales', [ticket_number, item_id], batch_ts, is_deleted FROM ${store_sales_images}
),
decided AS (
    SELECT entity, arg_max(is_deleted, batch_ts) AS deletes, count(*) FILTER (batch_ts IS NULL) AS loaded
    FROM images
    GROUP BY entity, row_key
    HAVING count(batch_ts) > 0
)
SELECT
    entity,
    if(deletes, if(loaded > 0, 'delete', 'ignore'), if(loaded > 0, 'update', 'insert')) AS outcome,
    count(*) AS key_count,
    sum(loaded)::BIGINT AS target_rows
FROM decided
GROUP BY ALL
