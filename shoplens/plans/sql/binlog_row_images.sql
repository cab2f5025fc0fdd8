SELECT log_file, log_offset, CAST(i - 1 AS INT) AS row_index, db_name, table_name, op, execute_time,
       CASE WHEN op = 'DELETE' THEN rows[i].before ELSE rows[i].after END AS columns
FROM binlog_entries, range(1, 10000) AS r(i)
WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND') AND db_name IS NOT NULL AND table_name IS NOT NULL
  AND op IN ('INSERT', 'UPDATE', 'DELETE') AND i <= len(rows)
