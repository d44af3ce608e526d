-- Every raw line with the first reason for which the load drops it, or null.
SELECT *, CASE
    WHEN ss_customer_sk IS NULL THEN 'null_customer'
    WHEN NOT EXISTS (FROM src_customer WHERE c_customer_sk = ss_customer_sk) THEN 'unknown_customer'
    WHEN ss_item_sk IS NULL THEN 'null_item'
    WHEN ss_sales_price IS NULL THEN 'null_price'
    WHEN coalesce(ss_quantity, 0) <= 0 THEN 'bad_quantity'
    WHEN NOT EXISTS (FROM src_item WHERE i_item_sk = ss_item_sk) THEN 'unknown_item'
    WHEN ss_store_sk IS NULL THEN 'null_store'
    WHEN NOT EXISTS (FROM src_store WHERE s_store_sk = ss_store_sk) THEN 'unknown_store'
END AS reason
FROM src_store_sales
