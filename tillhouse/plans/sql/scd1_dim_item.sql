SELECT * EXCLUDE (is_deleted) FROM ${merge_silver_item} WHERE NOT is_deleted
