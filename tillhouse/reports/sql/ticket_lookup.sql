SELECT * FROM src_store_sales QUALIFY ss_ticket_number = max(ss_ticket_number) OVER ()
