-- A flag is 1 on the first click of a visitor in the period, by (event time, position).
flags AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY user_id, channel_id ORDER BY event_time, topic_partition, topic_offset) = 1 AS INT) AS is_new,
    CAST(row_number() OVER (PARTITION BY user_id, channel_id, hour ORDER BY event_time, topic_partition, topic_offset) = 1 AS INT) AS is_hour_new,
    CAST(row_number() OVER (PARTITION BY user_id, channel_id, day ORDER BY event_time, topic_partition, topic_offset) = 1 AS INT) AS is_day_new,
    CAST(row_number() OVER (PARTITION BY user_id, channel_id, month ORDER BY event_time, topic_partition, topic_offset) = 1 AS INT) AS is_month_new
  FROM clicks
)
