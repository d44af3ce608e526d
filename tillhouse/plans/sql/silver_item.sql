SELECT * EXCLUDE (batch_ts) FROM ${item_images} WHERE batch_ts IS NULL
