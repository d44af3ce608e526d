SELECT 'bronze' AS layer, 'customer' AS table_name, count(*) AS row_count FROM ${bronze_customer}
UNION ALL SELECT 'bronze', 'item', count(*) FROM ${bronze_item}
UNION ALL SELECT 'bronze', 'store', count(*) FROM ${bronze_store}
UNION ALL SELECT 'bronze', 'store_sales', count(*) FROM ${bronze_store_sales}
UNION ALL SELECT 'silver', 'customer', count(*) FROM ${silver_customer}
UNION ALL SELECT 'silver', 'item', count(*) FROM ${silver_item}
UNION ALL SELECT 'silver', 'store', count(*) FROM ${silver_store}
UNION ALL SELECT 'silver', 'store_sales', count(*) FROM ${silver_store_sales}
UNION ALL SELECT 'gold', 'dim_customer', count(*) FROM ${gold_dim_customer}
UNION ALL SELECT 'gold', 'dim_item', count(*) FROM ${gold_dim_item}
UNION ALL SELECT 'gold', 'dim_store', count(*) FROM ${gold_dim_store}
UNION ALL SELECT 'gold', 'fact_store_sales', count(*) FROM ${gold_fact_store_sales}
