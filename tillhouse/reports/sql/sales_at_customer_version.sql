SELECT ticket_number, item_id, sale.customer_id, sold_at, paid_amount, from_dt, attribute_hash, preferred_cust_flag
FROM (SELECT *, row_number() OVER () AS line FROM ${merge_fact_store_sales}) sale
LEFT JOIN ${scd2_dim_customer} known
    ON known.customer_id = sale.customer_id
    AND coalesce(from_dt, '-infinity') <= sold_at AND sold_at < coalesce(to_dt, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY attribute_hash, from_dt NULLS FIRST, preferred_cust_flag NULLS FIRST
) = 1
