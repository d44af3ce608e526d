-- Every customer image as the version that it would be, lasting until a later image ends it.
WITH images AS (FROM ${customer_images})
SELECT
    batch_ts, is_deleted,
    customer_id, customer_ext_id, first_name, last_name, email_address_hash, preferred_cust_flag,
    birth_day, birth_month, birth_year, created_date,
    coalesce(batch_ts, created_date) AS from_dt, to_dt, to_dt IS NULL AS current_flag, attribute_hash
FROM (
    SELECT *, (
        SELECT min(later.batch_ts)
        FROM images later
        WHERE later.customer_id = image.customer_id
            AND later.batch_ts > coalesce(image.batch_ts, '-infinity')
            AND (later.is_deleted OR later.attribute_hash <> image.attribute_hash)
    ) AS to_dt
    FROM images image
)
