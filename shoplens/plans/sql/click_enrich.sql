SELECT topic_partition, topic_offset, event_time, weight, channel_id, user_id, network, source, browser,
       area AS address, month, day, hour, is_new, is_hour_new, is_day_new, is_month_new
FROM flags
