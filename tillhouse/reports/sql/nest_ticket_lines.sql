SELECT
    ss_ticket_number AS ticket_id,
    min(ss_customer_sk) AS customer_id,
    count(*) AS line_count,
    coalesce(sum(ss_net_paid), 0)::DECIMAL(17, 2) AS paid_total,
    list(
        {'item_id': ss_item_sk, 'quantity': ss_quantity, 'paid_amount': ss_net_paid}
        ORDER BY ss_item_sk NULLS FIRST, ss_quantity NULLS FIRST, ss_net_paid NULLS FIRST
    ) AS ticket_lines
FROM src_store_sales
WHERE ss_ticket_number IS NOT NULL
GROUP BY ALL
