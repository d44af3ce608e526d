SELECT * EXCLUDE (batch_ts, is_deleted) REPLACE (NULL::TIMESTAMP AS to_dt, true AS current_flag)
FROM ${customer_versions}
WHERE batch_ts IS NULL
