SELECT src_store.*, (SELECT d_date FROM date_dim WHERE d_date_sk = s_closed_date_sk) AS closed_date
FROM src_store
