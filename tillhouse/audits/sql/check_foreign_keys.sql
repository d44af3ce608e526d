WITH parents AS (
    SELECT 'ss_customer_sk' AS column_name, c_customer_sk AS missing_key FROM src_customer
    UNION ALL SELECT 'ss_item_sk', i_item_sk FROM src_item
    UNION ALL SELECT 'ss_store_sk', s_store_sk FROM src_store
    UNION ALL SELECT 'ss_sold_date_sk', d_date_sk FROM date_dim
    UNION ALL SELECT 'ss_sold_time_sk', t_time_sk FROM time_dim
),
used AS (
    UNPIVOT src_store_sales
    ON ss_customer_sk, ss_item_sk, ss_store_sk, ss_sold_date_sk, ss_sold_time_sk
    INTO NAME column_name VALUE missing_key
)
SELECT column_name, missing_key, count(*) AS line_count, min(ss_ticket_number) AS first_ticket
FROM used ANTI JOIN parents USING (column_name, missing_key)
GROUP BY ALL
