FROM ${bronze_customer} WHERE false
UNION ALL BY NAME
SELECT
    customer_id AS c_customer_sk,
    format('NC_{}', customer_id) AS c_customer_id,
    format('FName_{}', customer_id) AS c_first_name,
    format('LName_{}', customer_id) AS c_last_name,
    strftime(requested_at, '%Y%m%d')::BIGINT AS c_first_sales_date_sk,
    requested_at::DATE AS c_created_date
FROM ${requested_sales}
WHERE create_new_customer
