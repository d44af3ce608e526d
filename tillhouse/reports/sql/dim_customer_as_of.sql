SELECT *
FROM ${scd2_dim_customer}
WHERE coalesce(from_dt, '-infinity') <= TIMESTAMP '2024-02-15' AND coalesce(to_dt, 'infinity') > TIMESTAMP '2024-02-15'
