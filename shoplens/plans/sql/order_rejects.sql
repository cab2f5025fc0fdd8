SELECT row_key, reason FROM order_checked WHERE reason IS NOT NULL
