SELECT * EXCLUDE (is_deleted) FROM ${silver_item}
