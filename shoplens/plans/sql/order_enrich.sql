SELECT row_key, order_id, merchant_id, pay_method, pay_amount, create_time, day, month, year
FROM orders_enriched
