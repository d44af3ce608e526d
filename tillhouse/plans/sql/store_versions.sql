-- Every store image as the version that it would be, lasting until a later image ends it.
WITH images AS (FROM ${store_images})
SELECT
    batch_ts, is_deleted,
    store_id, store_ext_id, store_name, store_company_name,
    store_city, store_county, store_state, store_zip, store_country, add_date, discontinued_date,
    coalesce(batch_ts, add_date) AS from_dt, to_dt, to_dt IS NULL AS current_flag, attribute_hash
FROM (
    SELECT *, (
        SELECT min(later.batch_ts)
        FROM images later
        WHERE later.store_id = image.store_id
            AND later.batch_ts > coalesce(image.batch_ts, '-infinity')
            AND (later.is_deleted OR later.attribute_hash <> image.attribute_hash)
    ) AS to_dt
    FROM images image
)
