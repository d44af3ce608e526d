SELECT
    src_store_sales.*,
    (SELECT d_date FROM date_dim WHERE d_date_sk = ss_sold_date_sk) AS ss_sold_date,
    (SELECT format('{}:{}:{}', t_hour, t_minute, t_second) FROM time_dim WHERE t_time_sk = ss_sold_time_sk)
        AS ss_sold_time
FROM src_store_sales
WHERE ss_customer_sk IN (SELECT c_customer_sk FROM src_customer)
