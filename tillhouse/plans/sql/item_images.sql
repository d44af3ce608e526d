-- Items as silver rows: the loaded ones (null batch_ts), and the last usable change per key and batch.
WITH changes AS (
    FROM item_changes
    WHERE change_action IN ('DELETE', 'INSERT', 'UPDATE')
    QUALIFY row_number() OVER (PARTITION BY i_item_sk, batch_ts ORDER BY change_seq DESC, change_action DESC) = 1
)
SELECT
    batch_ts, i_item_sk AS item_id, i_item_id AS item_ext_id,
    i_product_name AS product_name, i_category AS category, i_brand AS brand, i_color AS color, i_size AS size,
    i_rec_start_date AS add_date, i_rec_end_date AS discontinued_date,
    change_action IS NOT DISTINCT FROM 'DELETE' AS is_deleted
FROM (FROM src_item UNION ALL BY NAME FROM changes)
WHERE i_item_sk IS NOT NULL
