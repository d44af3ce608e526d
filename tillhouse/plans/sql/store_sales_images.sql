-- Sale lines as silver rows: the loaded ones (null batch_ts), and the last usable change per key and batch.
-- An invalid line is dropped by the load and counts as deleted in a change.
WITH changes AS (
    FROM store_sales_changes
    WHERE change_action IN ('DELETE', 'INSERT', 'UPDATE') AND ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ss_ticket_number, ss_item_sk, batch_ts ORDER BY change_seq DESC, change_action DESC
    ) = 1
),
lines AS (
    SELECT
        *,
        TRY_CAST(string_split(ss_sold_time, ':') AS INTEGER[]) AS clock,
        coalesce(ss_quantity, 0) > 0 AND list_count([ss_customer_sk, ss_item_sk, ss_sales_price]) = 3 AS is_valid
    FROM (FROM ${bronze_store_sales} UNION ALL BY NAME FROM changes)
)
SELECT
    batch_ts,
    ss_ticket_number AS ticket_number, ss_customer_sk AS customer_id, ss_store_sk AS store_id, ss_item_sk AS item_id,
    ss_quantity AS quantity, ss_sales_price AS sales_price, ss_ext_sales_price AS ext_sales_price,
    ss_coupon_amt AS coupon_amt, ss_net_paid AS paid_amount,
    ss_sold_date,
    CASE WHEN regexp_full_match(ss_sold_time, '\d\d?:\d\d?:\d\d?') AND clock[1] < 24 AND clock[2] < 60 AND clock[3] < 60
        THEN ss_sold_date + make_time(clock[1], clock[2], clock[3])
    END AS sold_at,
    change_action IS NOT DISTINCT FROM 'DELETE' OR NOT is_valid AS is_deleted
FROM lines
WHERE is_valid OR batch_ts IS NOT NULL
