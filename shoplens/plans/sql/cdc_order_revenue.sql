SELECT merchant_id, grain, period, count(*) AS order_count,
       CAST(coalesce(sum(pay_amount), 0) AS DECIMAL(18,2)) AS amount
FROM order_grains GROUP BY merchant_id, grain, period
