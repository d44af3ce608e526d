SELECT ss_customer_sk, ss_ticket_number, ss_item_sk, ss_store_sk, ss_sold_date_sk, ss_quantity, ss_sales_price,
    ss_net_paid
FROM src_store_sales
WHERE ss_customer_sk IN (SELECT customer_id FROM sale_requests WHERE receipt_json IS NULL)
