SELECT topic_partition, topic_offset, user_id, channel_id, event_time,
       is_new, is_hour_new, is_day_new, is_month_new
FROM flags
