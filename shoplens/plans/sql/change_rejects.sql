SELECT topic_partition, topic_offset, value, reason FROM change_checked WHERE reason IS NOT NULL
