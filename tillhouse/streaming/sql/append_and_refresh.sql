WITH sales AS (FROM ${requested_sales})
SELECT
    layer,
    table_name,
    row_count AS rows_before,
    row_count + CASE
        WHEN table_name LIKE '%sales' THEN (SELECT count(*) FROM sales)
        WHEN table_name LIKE '%customer' THEN (SELECT count(*) FROM sales WHERE create_new_customer)
        ELSE 0
    END AS rows_after
FROM ${full_load}
