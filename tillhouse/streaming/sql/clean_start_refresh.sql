-- The same as a refresh after a load of empty extracts.
WITH src_customer AS (FROM main.src_customer LIMIT 0),
src_item AS (FROM main.src_item LIMIT 0),
src_store AS (FROM main.src_store LIMIT 0),
src_store_sales AS (FROM main.src_store_sales LIMIT 0)
SELECT * FROM ${incremental_refresh}
