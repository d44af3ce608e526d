SELECT
    ticket_number, customer_id, item_id, store_id,
    quantity, sales_price, ext_sales_price, coupon_amt, paid_amount, sold_at,
    year(sold_at)::INTEGER AS sale_year, month(sold_at)::INTEGER AS sale_month, day(sold_at)::INTEGER AS sale_day,
    hour(sold_at)::INTEGER AS sale_hour, minute(sold_at)::INTEGER AS sale_minute
FROM ${silver_store_sales}
WHERE NOT is_deleted
    AND customer_id IN (SELECT customer_id FROM ${silver_customer})
    AND item_id IN (SELECT item_id FROM ${silver_item})
    AND store_id IN (SELECT store_id FROM ${silver_store})
