SELECT user_id, channel_id, max(event_time) AS last_visit FROM clicks GROUP BY user_id, channel_id
