SELECT * EXCLUDE (batch_ts) FROM ${store_sales_images} WHERE batch_ts IS NULL
