-- The inputs of each fingerprint, in order: as loaded, as the old merge inserts, and as it updates.
SELECT
    'customer' AS entity,
    c_customer_sk AS entity_id,
    md5(concat(
        c_first_name, c_last_name, c_email_address, c_preferred_cust_flag,
        c_birth_day, c_birth_month, c_birth_year, c_created_date
    )) AS load_hash,
    md5(concat(
        c_first_name, c_last_name, md5(c_email_address), c_preferred_cust_flag,
        c_birth_day, c_birth_month, c_birth_year, c_created_date
    )) AS insert_hash,
    insert_hash AS update_hash
FROM ${bronze_customer}
WHERE c_customer_sk IS NOT NULL
UNION ALL
SELECT
    'store',
    s_store_sk,
    md5(concat(
        s_store_id, s_store_name, s_company_name, s_city, s_county, s_state, s_zip, s_country,
        s_rec_start_date, s_rec_end_date
    )),
    md5(concat(
        s_store_sk, s_store_name, s_company_name, s_city, s_county, s_state, s_zip, s_country,
        s_rec_start_date, s_rec_end_date
    )),
    md5(concat(
        s_store_sk, s_store_name, s_company_name, s_city, s_county, s_state, s_country, s_country,
        s_rec_start_date, s_rec_end_date
    ))
FROM src_store
WHERE s_store_sk IS NOT NULL
