WITH needs AS (
    UNPIVOT (SELECT DISTINCT * FROM store_sales_changes WHERE change_action IN ('INSERT', 'UPDATE'))
    ON ss_customer_sk AS 'customer', ss_item_sk AS 'item', ss_store_sk AS 'store'
    INTO NAME entity VALUE parent_id
),
loaded AS (
    SELECT 'customer' AS entity, c_customer_sk AS parent_id FROM src_customer
    UNION ALL SELECT 'item', i_item_sk FROM src_item
    UNION ALL SELECT 'store', s_store_sk FROM src_store
),
arrivals AS (
    SELECT entity, parent_id, min(batch_ts) AS parent_ts
    FROM (
        SELECT 'customer' AS entity, c_customer_sk AS parent_id, change_action, batch_ts FROM customer_changes
        UNION ALL SELECT 'item', i_item_sk, change_action, batch_ts FROM item_changes
        UNION ALL SELECT 'store', s_store_sk, change_action, batch_ts FROM store_changes
    )
    WHERE change_action IN ('INSERT', 'UPDATE')
    GROUP BY ALL
)
SELECT
    entity, parent_id, count(*) AS waiting_changes, min(batch_ts) AS first_sale_ts, parent_ts,
    date_sub('minute', min(batch_ts), parent_ts) AS wait_minutes
FROM needs ANTI JOIN loaded USING (entity, parent_id) LEFT JOIN arrivals USING (entity, parent_id)
WHERE coalesce(parent_ts, 'infinity') > batch_ts
GROUP BY entity, parent_id, parent_ts
