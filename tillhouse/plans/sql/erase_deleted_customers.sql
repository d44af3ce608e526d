-- Deleted customers keep their rows and periods, but no personal value and no profiled line.
WITH silver AS (FROM ${merge_silver_customer}),
erased AS (SELECT DISTINCT customer_id FROM silver WHERE is_deleted),
held AS (
    SELECT 'silver' AS layer, * FROM silver
    UNION ALL BY NAME
    SELECT 'gold' AS layer, * FROM ${scd2_dim_customer}
),
profiled AS (
    SELECT ss_customer_sk AS customer_id, count(coalesce(ss_cdemo_sk, ss_hdemo_sk, ss_addr_sk)) AS line_count
    FROM ${bronze_store_sales}
    GROUP BY ALL
),
remaining AS (
    SELECT * FROM held ANTI JOIN erased USING (customer_id) LEFT JOIN profiled USING (customer_id)
    UNION ALL BY NAME
    SELECT layer, customer_id, from_dt, to_dt FROM held SEMI JOIN erased USING (customer_id)
)
SELECT layer, customer_id, customer_ext_id, first_name, last_name, email_address_hash, birth_day, birth_month,
    birth_year, attribute_hash, from_dt, to_dt, coalesce(line_count, 0) AS profiled_lines
FROM remaining
