-- The declared length of each text column of the three extracts.
WITH limits (column_name, max_length) AS (VALUES
    ('c_customer_id', 16), ('c_salutation', 10), ('c_first_name', 20), ('c_last_name', 30),
    ('c_preferred_cust_flag', 1), ('c_birth_country', 20), ('c_login', 13), ('c_email_address', 50),
    ('c_last_review_date', 10),
    ('i_item_id', 16), ('i_item_desc', 200), ('i_brand', 50), ('i_class', 50), ('i_category', 50), ('i_manufact', 50),
    ('i_size', 20), ('i_formulation', 20), ('i_color', 20), ('i_units', 10), ('i_container', 10),
    ('i_product_name', 50),
    ('s_store_id', 16), ('s_store_name', 50), ('s_hours', 20), ('s_manager', 40), ('s_geography_class', 100),
    ('s_market_desc', 100), ('s_market_manager', 40), ('s_division_name', 50), ('s_company_name', 50),
    ('s_street_number', 10), ('s_street_name', 60), ('s_street_type', 15), ('s_suite_number', 10), ('s_city', 60),
    ('s_county', 30), ('s_state', 2), ('s_zip', 10), ('s_country', 20)
),
records AS (
    SELECT 'src_customer' AS table_name, c_customer_sk AS row_key, to_json(src_customer) AS record FROM src_customer
    UNION ALL SELECT 'src_item', i_item_sk, to_json(src_item) FROM src_item
    UNION ALL SELECT 'src_store', s_store_sk, to_json(src_store) FROM src_store
)
SELECT table_name, row_key, column_name, max_length, length(record ->> column_name)::INTEGER AS actual_length
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
JOIN limits USING (column_name)
WHERE actual_length > max_length
