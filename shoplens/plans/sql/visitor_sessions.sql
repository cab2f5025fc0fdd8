SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS clicks, CAST(sum(weight) AS BIGINT) AS pv,
       count(DISTINCT channel_id) AS channels, first(channel_id ORDER BY rn) AS entry_channel, last(channel_id ORDER BY rn) AS exit_channel,
       first(source ORDER BY rn) AS source
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY rn) AS session
  FROM (
    SELECT *, row_number() OVER w AS rn,
           CASE WHEN event_time - lag(event_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM clicks WINDOW w AS (PARTITION BY user_id ORDER BY event_time, topic_partition, topic_offset)
  )
)
GROUP BY user_id, session
