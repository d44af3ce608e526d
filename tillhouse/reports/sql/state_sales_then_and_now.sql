WITH lines AS (
    SELECT
        store_id, paid_amount,
        min(store_state) FILTER (
            coalesce(from_dt, '-infinity') <= sold_at AND sold_at < coalesce(to_dt, 'infinity')
        ) AS state_then,
        min(store_state) FILTER (current_flag) AS state_now
    FROM (SELECT *, row_number() OVER () AS line FROM ${merge_fact_store_sales})
        LEFT JOIN ${scd2_dim_store} USING (store_id)
    GROUP BY line, store_id, paid_amount
)
SELECT
    state_then, state_now, count(*) AS line_count, count(DISTINCT store_id) AS store_count,
    coalesce(sum(paid_amount), 0)::DECIMAL(17, 2) AS paid_total
FROM lines
GROUP BY ALL
