SELECT 'analysis_merchant' AS store, merchant_id || ':' || period AS row_key,
       MAP {'merchantId': merchant_id, 'date': period,
            'amount': CAST(CAST(coalesce(sum(pay_amount), 0) AS DECIMAL(18,2)) AS VARCHAR),
            'count': CAST(count(*) AS VARCHAR)} AS cells
FROM order_grains WHERE merchant_id IS NOT NULL GROUP BY merchant_id, grain, period
UNION ALL
SELECT 'analysis_payment', pay_method || ':' || period,
       MAP {'date': period, 'payMethod': pay_method, 'count': CAST(count(*) AS VARCHAR),
            'money': CAST(CAST(coalesce(sum(pay_amount), 0) AS DECIMAL(18,2)) AS VARCHAR)}
FROM order_grains WHERE pay_method IS NOT NULL GROUP BY pay_method, grain, period
UNION ALL
SELECT table_name, row_key, cells FROM stored_counters s
WHERE table_name = 'analysis_merchant' AND row_key NOT IN (
  SELECT merchant_id || ':' || period FROM order_grains WHERE merchant_id IS NOT NULL)
UNION ALL
SELECT table_name, row_key, cells FROM stored_counters s
WHERE table_name = 'analysis_payment' AND row_key NOT IN (
  SELECT pay_method || ':' || period FROM order_grains WHERE pay_method IS NOT NULL)
