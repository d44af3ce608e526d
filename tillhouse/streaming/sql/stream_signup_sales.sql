SELECT DISTINCT
    signup.change_seq AS signup_seq, sale.change_seq AS sale_seq, ss_customer_sk AS customer_id,
    signup.batch_ts AS signup_ts, sale.batch_ts AS sale_ts,
    ss_ticket_number AS ticket_number, ss_item_sk AS item_id, ss_net_paid AS paid_amount
FROM customer_changes signup JOIN store_sales_changes sale ON ss_customer_sk = c_customer_sk
WHERE signup.change_action = 'INSERT' AND sale.change_action = 'INSERT'
    AND c_created_date = signup.batch_ts::DATE
    AND sale.batch_ts BETWEEN signup.batch_ts - INTERVAL 2 HOUR AND signup.batch_ts + INTERVAL 24 HOUR
