SELECT ad_campaign, day, count(*) AS order_count, count(DISTINCT user_id) AS buyers, CAST(coalesce(sum(pay_amount), 0) AS DECIMAL(18,2)) AS amount
FROM (
  SELECT o.row_key, o.user_id, o.day, o.pay_amount,
         arg_max(struct_pack(name := a.ad_campaign), [epoch_ms(a.event_time), a.topic_partition, a.topic_offset]).name AS ad_campaign
  FROM orders_enriched o
  LEFT JOIN ads_timed a ON a.click_user_id = o.user_id AND a.event_time <= o.create_time AND trim(a.click_user_id, E' \t\r\n') <> ''
  GROUP BY ALL
)
GROUP BY ad_campaign, day
