-- Customers as silver rows: the loaded ones (null batch_ts), and the last usable change per key and batch.
WITH changes AS (
    FROM customer_changes
    WHERE change_action IN ('DELETE', 'INSERT', 'UPDATE')
    QUALIFY row_number() OVER (PARTITION BY c_customer_sk, batch_ts ORDER BY change_seq DESC, change_action DESC) = 1
)
SELECT
    batch_ts,
    c_customer_sk AS customer_id,
    c_customer_id AS customer_ext_id,
    c_first_name AS first_name,
    md5(c_email_address) AS email_address_hash,
    c_last_name AS last_name,
    c_preferred_cust_flag AS preferred_cust_flag,
    c_birth_day AS birth_day,
    c_birth_month AS birth_month,
    c_birth_year AS birth_year,
    c_created_date AS created_date,
    change_action IS NOT DISTINCT FROM 'DELETE' AS is_deleted,
    md5(concat(
        c_first_name, c_last_name, c_email_address, c_preferred_cust_flag,
        c_birth_day, c_birth_month, c_birth_year, c_created_date
    )) AS attribute_hash
FROM (FROM ${bronze_customer} UNION ALL BY NAME FROM changes)
WHERE c_customer_sk IS NOT NULL
