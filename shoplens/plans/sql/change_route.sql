SELECT topic_partition, topic_offset, target, row_key FROM routed
