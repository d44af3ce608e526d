SELECT
    CASE
        WHEN reason LIKE '%customer' THEN 'bronze'
        WHEN reason IN ('null_item', 'null_price', 'bad_quantity') THEN 'silver'
        ELSE 'gold'
    END AS layer,
    reason, ss_ticket_number, ss_item_sk, ss_customer_sk, ss_store_sk, ss_quantity, ss_sales_price, ss_net_paid
FROM ${judged_sales}
WHERE reason IS NOT NULL
