-- A key takes the values of its last upsert, once per loaded row, and the flag of its last change.
WITH images AS (FROM ${customer_images}),
loaded AS (FROM images WHERE batch_ts IS NULL),
newest AS (FROM images WHERE NOT is_deleted QUALIFY batch_ts = max(batch_ts) OVER (PARTITION BY customer_id)),
flags AS (SELECT customer_id, arg_max(is_deleted, batch_ts) AS flag FROM images GROUP BY ALL),
merged AS (
    FROM loaded ANTI JOIN newest USING (customer_id)
    UNION ALL
    SELECT newest.* FROM newest LEFT JOIN loaded USING (customer_id)
)
SELECT merged.* EXCLUDE (batch_ts) REPLACE (flag IS TRUE AS is_deleted)
FROM merged LEFT JOIN flags USING (customer_id)
