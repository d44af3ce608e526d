WITH customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, preferred_cust_flag, birth_year
    FROM ${scd2_dim_customer} WHERE current_flag ORDER BY ALL NULLS FIRST
),
items AS (
    SELECT DISTINCT ON (item_id) item_id, category, brand, product_name FROM ${scd1_dim_item} ORDER BY ALL NULLS FIRST
),
stores AS (
    SELECT DISTINCT ON (store_id) store_id, store_state, store_city, store_name
    FROM ${scd2_dim_store} WHERE current_flag ORDER BY ALL NULLS FIRST
)
SELECT
    ticket_number, customer_id, item_id, store_id, quantity, paid_amount, sold_at,
    preferred_cust_flag, birth_year, category, brand, product_name, store_state, store_city, store_name
FROM ${merge_fact_store_sales}
LEFT JOIN customers USING (customer_id)
LEFT JOIN items USING (item_id)
LEFT JOIN stores USING (store_id)
