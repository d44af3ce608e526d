-- Each change is compared with what came just before it: the previous change, or else every loaded row.
WITH images AS (
    SELECT
        customer_id, batch_ts, is_deleted, customer_ext_id, attribute_hash,
        row(*COLUMNS(* EXCLUDE (batch_ts))) AS content,
        dense_rank() OVER (PARTITION BY customer_id ORDER BY batch_ts NULLS FIRST) AS turn
    FROM ${customer_images}
),
compared AS (
    SELECT
        image.*,
        bool_or(NOT earlier.is_deleted) AS existed,
        bool_or(NOT earlier.is_deleted AND earlier.turn = image.turn - 1) AS was_live,
        bool_or(earlier.content IS DISTINCT FROM image.content AND earlier.turn = image.turn - 1) AS differs
    FROM images image LEFT JOIN images earlier ON earlier.customer_id = image.customer_id AND earlier.turn < image.turn
    WHERE image.batch_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    batch_ts,
    CASE
        WHEN is_deleted THEN if(was_live, 'delete', NULL)
        WHEN was_live THEN if(differs, 'update', NULL)
        WHEN existed THEN 'revive'
        ELSE 'insert'
    END AS change_kind,
    if(is_deleted, NULL, customer_ext_id) AS customer_ext_id,
    if(is_deleted, NULL, attribute_hash) AS attribute_hash
FROM compared
WHERE change_kind IS NOT NULL
