-- Order rows decoded: text cells, strict amounts and creation time, and the reject reason.
order_parts AS (
  SELECT row_key,
         cells['orderId'] AS order_id, cells['userId'] AS user_id, cells['merchantId'] AS merchant_id,
         cells['commodityId'] AS commodity_id, cells['activityNum'] AS activity_num, cells['payMethod'] AS pay_method,
         CASE WHEN regexp_full_match(cells['orderAmount'], '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(cells['orderAmount'] AS DECIMAL(18,2)) END AS order_amount,
         CASE WHEN regexp_full_match(cells['payAmount'], '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(cells['payAmount'] AS DECIMAL(18,2)) END AS pay_amount,
         CASE WHEN regexp_full_match(cells['benefitAmount'], '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(cells['benefitAmount'] AS DECIMAL(18,2)) END AS benefit_amount,
         CASE WHEN regexp_full_match(cells['voucherAmount'], '-?[0-9]+(\.[0-9]{1,2})?') THEN CAST(cells['voucherAmount'] AS DECIMAL(18,2)) END AS voucher_amount,
         CASE WHEN regexp_full_match(cells['createTime'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(cells['createTime'], '%Y-%m-%d %H:%M:%S') END AS create_time,
         CASE WHEN regexp_full_match(cells['payTime'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(cells['payTime'], '%Y-%m-%d %H:%M:%S') END AS pay_time,
         cells['createTime'] AS created_text
  FROM order_rows
),
order_checked AS (
  SELECT *,
         CASE WHEN coalesce(created_text, '') = '' THEN 'no_create_time'
              WHEN create_time IS NULL THEN 'bad_create_time' END AS reason
  FROM order_parts
),
orders_enriched AS (
  SELECT *, strftime(create_time, '%Y%m%d') AS day, strftime(create_time, '%Y%m') AS month,
         strftime(create_time, '%Y') AS year
  FROM order_checked WHERE reason IS NULL
),
order_grains AS (
  SELECT merchant_id, pay_method, pay_amount, 'day' AS grain, day AS period FROM orders_enriched
  UNION ALL SELECT merchant_id, pay_method, pay_amount, 'month', month FROM orders_enriched
  UNION ALL SELECT merchant_id, pay_method, pay_amount, 'year', year FROM orders_enriched
)
