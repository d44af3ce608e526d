WITH records AS (
    SELECT 'src_store_sales' AS table_name, ss_ticket_number AS key_value, ss_item_sk AS item_key,
        to_json(line) AS record
    FROM src_store_sales line
    WHERE ss_item_sk IS NOT NULL
    UNION ALL SELECT 'src_customer', c_customer_sk, NULL, to_json(src_customer) FROM src_customer
    UNION ALL SELECT 'src_item', i_item_sk, NULL, to_json(src_item) FROM src_item
    UNION ALL SELECT 'src_store', s_store_sk, NULL, to_json(src_store) FROM src_store
)
SELECT table_name, key_value, item_key, count(*) AS row_count, count(DISTINCT record) AS distinct_rows
FROM records
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
