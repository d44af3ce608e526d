SELECT
    'silver' AS layer, 'store_sales' AS table_name, count(*) AS row_count,
    count(*) FILTER (NOT is_deleted) AS live_count,
    coalesce(sum(paid_amount) FILTER (NOT is_deleted), 0)::DECIMAL(17, 2) AS paid_total
FROM ${merge_silver_store_sales}
UNION ALL SELECT 'silver', 'customer', count(*), count(*) FILTER (NOT is_deleted), NULL FROM ${merge_silver_customer}
UNION ALL SELECT 'silver', 'item', count(*), count(*) FILTER (NOT is_deleted), NULL FROM ${merge_silver_item}
UNION ALL SELECT 'silver', 'store', count(*), count(*) FILTER (NOT is_deleted), NULL FROM ${merge_silver_store}
UNION ALL SELECT 'gold', 'dim_customer', count(*), count(*) FILTER (current_flag), NULL FROM ${scd2_dim_customer}
UNION ALL SELECT 'gold', 'dim_item', count(*), count(*), NULL FROM ${scd1_dim_item}
UNION ALL SELECT 'gold', 'dim_store', count(*), count(*) FILTER (current_flag), NULL FROM ${scd2_dim_store}
UNION ALL
SELECT 'gold', 'fact_store_sales', count(*), count(*), coalesce(sum(paid_amount), 0)::DECIMAL(17, 2)
FROM ${merge_fact_store_sales}
