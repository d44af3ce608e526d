SELECT * EXCLUDE (batch_ts) FROM ${store_images} WHERE batch_ts IS NULL
