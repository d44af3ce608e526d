WITH logged AS (SELECT DISTINCT * FROM store_sales_changes),
silver AS MATERIALIZED (FROM ${merge_silver_store_sales} WHERE NOT is_deleted),
fact AS MATERIALIZED (FROM ${merge_fact_store_sales}),
counted AS (
    SELECT
        ticket_id,
        (SELECT count(*) FROM logged WHERE ss_ticket_number = ticket_id) AS log_changes,
        (SELECT count(*) FROM silver WHERE ticket_number = ticket_id) AS silver_lines,
        (SELECT count(*) FROM fact WHERE ticket_number = ticket_id) AS fact_lines
    FROM (SELECT DISTINCT ticket_id FROM ${flatten_receipts} WHERE ticket_id IS NOT NULL)
)
SELECT *, CASE
    WHEN fact_lines > 0 THEN 'fact'
    WHEN silver_lines > 0 THEN 'silver'
    WHEN log_changes > 0 THEN 'log'
    ELSE 'nowhere'
END AS reached
FROM counted
