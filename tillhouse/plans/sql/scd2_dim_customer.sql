-- An upsert becomes a version unless an earlier image with its hash is still in force.
WITH candidates AS (FROM ${customer_versions} WHERE NOT is_deleted)
SELECT * EXCLUDE (batch_ts, is_deleted)
FROM candidates candidate
WHERE NOT EXISTS (
    FROM candidates earlier
    WHERE earlier.customer_id = candidate.customer_id
        AND earlier.attribute_hash = candidate.attribute_hash
        AND coalesce(earlier.batch_ts, '-infinity') < candidate.batch_ts
        AND coalesce(earlier.to_dt, 'infinity') > candidate.batch_ts
)
