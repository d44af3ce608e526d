WITH images AS (FROM ${store_sales_images}),
changed AS (SELECT ticket_number, list(DISTINCT item_id) AS items FROM images WHERE batch_ts IS NOT NULL GROUP BY ALL)
SELECT
    ticket_number,
    count(*) AS loaded_lines,
    len(items) AS changed_items,
    count(*) FILTER (item_id NOT IN items) AS bystander_lines,
    coalesce(sum(paid_amount) FILTER (item_id NOT IN items), 0)::DECIMAL(17, 2) AS bystander_paid
FROM images JOIN changed USING (ticket_number)
WHERE batch_ts IS NULL
GROUP BY ALL
HAVING bystander_lines > 0
