SELECT topic_partition, topic_offset, value, reason FROM ad_parts WHERE reason IS NOT NULL
