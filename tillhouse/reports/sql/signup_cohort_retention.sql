WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(created_date))::DATE AS cohort_month
        FROM ${silver_customer} GROUP BY ALL)
)
SELECT
    cohort_month, date_diff('month', cohort_month, sold_at)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM cohorts JOIN ${gold_fact_store_sales} USING (customer_id)
WHERE months_since >= 0
GROUP BY 1, 2, 3
