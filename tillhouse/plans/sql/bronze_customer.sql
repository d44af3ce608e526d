SELECT src_customer.*, (SELECT d_date FROM date_dim WHERE d_date_sk = c_first_sales_date_sk) AS c_created_date
FROM src_customer
