SELECT topic_partition, topic_offset, db_name, table_name, event_type, log_file, log_offset, row_index,
       execute_time, columns
FROM changes
