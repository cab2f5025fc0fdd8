SELECT channel_id, cohort_day, CAST(days_after AS INT) AS days_after, visitors, max(visitors) FILTER (WHERE days_after = 0) OVER (PARTITION BY channel_id, cohort_day) AS cohort_size
FROM (
  SELECT channel_id, cohort_day, date_diff('day', strptime(cohort_day, '%Y%m%d'), strptime(day, '%Y%m%d')) AS days_after, count(DISTINCT user_id) AS visitors
  FROM (SELECT *, min(day) OVER (PARTITION BY user_id, channel_id) AS cohort_day FROM ranked WHERE NOT has_history)
  GROUP BY ALL
)
