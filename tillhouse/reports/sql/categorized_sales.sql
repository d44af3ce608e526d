SELECT *, (SELECT min(i_category) FROM src_item WHERE i_item_sk = item_id) AS category
FROM ${gold_fact_store_sales}
