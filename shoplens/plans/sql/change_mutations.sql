SELECT topic_partition, topic_offset, target, row_key, log_file, log_offset, kind, column_name, value FROM muts
