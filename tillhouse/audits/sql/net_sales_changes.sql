SELECT
    ss_ticket_number, ss_item_sk, change_seq, change_action, batch_ts, ss_customer_sk, ss_store_sk, ss_quantity,
    ss_sales_price, ss_ext_sales_price, ss_coupon_amt, ss_net_paid, ss_sold_date, ss_sold_time,
    count(*) OVER line AS change_count
FROM (SELECT DISTINCT * FROM store_sales_changes)
WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL AND change_action IN ('DELETE', 'INSERT', 'UPDATE')
WINDOW line AS (PARTITION BY ss_ticket_number, ss_item_sk)
QUALIFY row_number() OVER (line ORDER BY batch_ts DESC, change_seq DESC, change_action DESC) = 1
