-- First click of each label, unless the stored last visit already had that label.
ranked AS (
  SELECT c.*, s.row_key IS NOT NULL AS has_history, s.s_hour,
    row_number() OVER (PARTITION BY user_id, channel_id ORDER BY event_time, topic_partition, topic_offset) AS rn_all,
    row_number() OVER (PARTITION BY user_id, channel_id, hour ORDER BY event_time, topic_partition, topic_offset) AS rn_hour,
    row_number() OVER (PARTITION BY user_id, channel_id, day ORDER BY event_time, topic_partition, topic_offset) AS rn_day,
    row_number() OVER (PARTITION BY user_id, channel_id, month ORDER BY event_time, topic_partition, topic_offset) AS rn_month
  FROM clicks c LEFT JOIN stored s ON s.row_key = c.user_id || ':' || c.channel_id
),
flags AS (
  SELECT *,
    CAST(rn_all = 1 AND NOT has_history AS INT) AS is_new,
    CAST(rn_hour = 1 AND (NOT has_history OR hour <> s_hour) AS INT) AS is_hour_new,
    CAST(rn_day = 1 AND (NOT has_history OR day <> left(s_hour, 8)) AS INT) AS is_day_new,
    CAST(rn_month = 1 AND (NOT has_history OR month <> left(s_hour, 6)) AS INT) AS is_month_new
  FROM ranked
)
