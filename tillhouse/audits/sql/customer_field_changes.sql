WITH halves AS (
    SELECT DISTINCT
        change_seq, change_action, batch_ts, c_customer_sk,
        md5(concat(
            c_first_name, c_last_name, c_email_address, c_preferred_cust_flag,
            c_birth_day, c_birth_month, c_birth_year, c_created_date
        )) AS fingerprint,
        md5(c_email_address) AS c_email_address,
        c_customer_id, c_first_name, c_last_name, c_preferred_cust_flag,
        COLUMNS(['c_birth_day', 'c_birth_month', 'c_birth_year', 'c_created_date'])::VARCHAR
    FROM customer_changes
),
fields AS (
    FROM halves UNPIVOT INCLUDE NULLS (
        content FOR field_name IN (COLUMNS(* EXCLUDE (change_seq, change_action, batch_ts, c_customer_sk, fingerprint)))
    )
)
SELECT
    change_seq, field_name, c_customer_sk AS customer_id, inserted.batch_ts,
    deleted.content AS old_value, inserted.content AS new_value,
    deleted.fingerprint <> inserted.fingerprint AS hash_changed
FROM fields deleted JOIN fields inserted USING (change_seq, c_customer_sk, field_name)
WHERE deleted.change_action = 'DELETE' AND inserted.change_action = 'INSERT' AND old_value IS DISTINCT FROM new_value
