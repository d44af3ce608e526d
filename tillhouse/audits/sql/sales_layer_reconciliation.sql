WITH lines AS (
    SELECT
        date_trunc('month', d_date)::DATE AS sale_month,
        coalesce(ss_net_paid, 0) AS paid,
        reason IS NULL OR reason NOT LIKE '%customer' AS in_bronze,
        reason IS NULL OR reason IN ('unknown_item', 'null_store', 'unknown_store') AS in_silver,
        reason IS NULL AS in_fact
    FROM ${judged_sales} LEFT JOIN date_dim ON d_date_sk = ss_sold_date_sk
)
SELECT
    sale_month,
    count(*) AS source_lines, sum(paid)::DECIMAL(17, 2) AS source_paid,
    count(*) FILTER (in_bronze) AS bronze_lines, sum(if(in_bronze, paid, 0))::DECIMAL(17, 2) AS bronze_paid,
    count(*) FILTER (in_silver) AS silver_lines, sum(if(in_silver, paid, 0))::DECIMAL(17, 2) AS silver_paid,
    count(*) FILTER (in_fact) AS fact_lines, sum(if(in_fact, paid, 0))::DECIMAL(17, 2) AS fact_paid
FROM lines
GROUP BY ALL
