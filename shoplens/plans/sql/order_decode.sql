SELECT row_key, order_id, user_id, merchant_id, commodity_id, activity_num, pay_method,
       order_amount, pay_amount, benefit_amount, voucher_amount, create_time, pay_time
FROM order_checked WHERE reason IS NULL
