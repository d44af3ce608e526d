-- Stores as silver rows: the loaded ones (null batch_ts), and the last usable change per key and batch.
WITH changes AS (
    FROM store_changes
    WHERE change_action IN ('DELETE', 'INSERT', 'UPDATE')
    QUALIFY row_number() OVER (PARTITION BY s_store_sk, batch_ts ORDER BY change_seq DESC, change_action DESC) = 1
)
SELECT
    batch_ts, s_store_sk AS store_id, s_store_id AS store_ext_id, s_store_name AS store_name,
    s_company_name AS store_company_name, s_city AS store_city, s_county AS store_county,
    s_state AS store_state, s_zip AS store_zip, s_country AS store_country,
    s_rec_start_date AS add_date, s_rec_end_date AS discontinued_date,
    change_action IS NOT DISTINCT FROM 'DELETE' AS is_deleted,
    md5(concat(
        s_store_id, s_store_name, s_company_name, s_city, s_county, s_state, s_zip, s_country,
        s_rec_start_date, s_rec_end_date
    )) AS attribute_hash
FROM (FROM src_store UNION ALL BY NAME FROM changes)
WHERE s_store_sk IS NOT NULL
