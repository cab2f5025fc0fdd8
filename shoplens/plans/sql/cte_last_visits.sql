-- Each visitor's last visit in the clicks, as visit-history cells.
last_visits AS (
  SELECT user_id || ':' || channel_id AS row_key, user_id, channel_id,
         CAST(epoch_ms(max(event_time)) AS VARCHAR) AS last_ms
  FROM clicks GROUP BY user_id, channel_id
)
