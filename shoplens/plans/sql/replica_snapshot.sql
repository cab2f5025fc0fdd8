SELECT target, row_key, column_name, value FROM snapshot
