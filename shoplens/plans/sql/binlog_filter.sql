SELECT * FROM binlog_entries
WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND') AND db_name IS NOT NULL AND table_name IS NOT NULL
