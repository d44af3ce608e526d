SELECT
    row_number() OVER (
        ORDER BY c_created_date DESC NULLS FIRST, c_customer_sk, c_customer_id, c_first_name, c_last_name
    )::INTEGER AS row_position,
    c_customer_sk, c_customer_id, c_first_name, c_last_name, c_created_date
FROM ${bronze_customer}
QUALIFY row_position <= 5
ORDER BY row_position
