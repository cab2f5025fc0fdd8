SELECT topic_partition, topic_offset, value, reason
FROM click_reasons
WHERE reason IS NOT NULL
