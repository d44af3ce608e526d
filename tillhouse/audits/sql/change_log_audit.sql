WITH deliveries AS (
    SELECT 'customer' AS entity, c_customer_sk::VARCHAR AS row_key, change_seq, change_action, batch_ts
        FROM customer_changes
    UNION ALL SELECT 'item', i_item_sk::VARCHAR, change_seq, change_action, batch_ts FROM item_changes
    UNION ALL SELECT 'store', s_store_sk::VARCHAR, change_seq, change_action, batch_ts FROM store_changes
    UNION ALL
    SELECT 'store_sales', ss_ticket_number || '/' || ss_item_sk, change_seq, change_action, batch_ts
        FROM store_sales_changes
),
changes AS (
    SELECT *, change_action NOT IN ('DELETE', 'INSERT', 'UPDATE') AS is_stray, count(*) AS copies
    FROM deliveries
    GROUP BY ALL
),
checked AS (
    SELECT *, NOT is_stray AND EXISTS (
        FROM changes other
        WHERE other.entity = this.entity AND other.row_key = this.row_key AND NOT other.is_stray
            AND other.change_seq > this.change_seq AND other.batch_ts < this.batch_ts
    ) AS is_overtaken
    FROM changes this
)
SELECT
    entity,
    batch_ts::DATE AS batch_date,
    sum(copies)::BIGINT AS delivered_rows,
    count(DISTINCT batch_ts) AS batch_count,
    count(*) AS distinct_rows,
    count(*) FILTER (row_key IS NULL) AS null_key_rows,
    count(*) FILTER (is_stray) AS stray_action_rows,
    count(*) FILTER (is_overtaken) AS overtaken_rows
FROM checked
GROUP BY ALL
