SELECT * EXCLUDE (batch_ts) FROM ${customer_images} WHERE batch_ts IS NULL
