-- Every change topic row checked, with its column list unnested in order.
change_json AS (
  SELECT topic_partition, topic_offset, value, CASE WHEN json_valid(value) THEN value END AS msg_json FROM change_topic
),
change_msg AS (SELECT *, CASE WHEN json_type(msg_json) = 'OBJECT' THEN msg_json END AS msg FROM change_json),
change_checked AS (
  SELECT *,
    CASE WHEN msg IS NULL THEN 'bad_json'
         WHEN json_type(msg, '$.columnValueList') IS DISTINCT FROM 'ARRAY'
              OR json_array_length(msg, '$.columnValueList') = 0 THEN 'no_columns'
         WHEN json_type(msg, '$.eventType') IS DISTINCT FROM 'VARCHAR'
              OR (msg ->> '$.eventType') NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_event_type'
    END AS reason
  FROM change_msg
),
change_cells AS (
  SELECT topic_partition, topic_offset, i,
         msg -> ('$.columnValueList[' || i || ']') AS e
  FROM change_checked, range(0, 1000) AS r(i)
  WHERE reason IS NULL AND i < json_array_length(msg, '$.columnValueList')
),
change_columns AS (
  SELECT topic_partition, topic_offset,
         list({'name': e ->> '$.columnName', 'value': e ->> '$.columnValue',
               'changed': CASE json_type(e, '$.isValid')
                            WHEN 'BOOLEAN' THEN CAST(e ->> '$.isValid' AS BOOLEAN)
                            WHEN 'VARCHAR' THEN lower(e ->> '$.isValid') = 'true'
                            ELSE false END} ORDER BY i) AS columns
  FROM change_cells GROUP BY topic_partition, topic_offset
),
changes AS (
  SELECT c.topic_partition, c.topic_offset, msg ->> '$.dbName' AS db_name, msg ->> '$.tableName' AS table_name,
         msg ->> '$.eventType' AS event_type, msg ->> '$.logFileName' AS log_file,
         try_cast(msg ->> '$.logFileOffset' AS BIGINT) AS log_offset,
         coalesce(try_cast(msg ->> '$.rowIndex' AS INT), 0) AS row_index,
         make_timestamp(try_cast(msg ->> '$.timestamp' AS BIGINT) * 1000) AS execute_time,
         l.columns
  FROM change_checked c JOIN change_columns l USING (topic_partition, topic_offset)
),
routed AS (
  SELECT *, 'mysql.' || db_name || '.' || table_name AS target, columns[1].value AS row_key FROM changes
),
muts AS (
  SELECT topic_partition, topic_offset, target, row_key, log_file, log_offset,
         'put' AS kind, u.c.name AS column_name, u.c.value AS value
  FROM (SELECT *, unnest(columns) AS c FROM routed WHERE event_type <> 'DELETE') u
  WHERE event_type = 'INSERT' OR coalesce(u.c.changed, false)
  UNION ALL
  SELECT topic_partition, topic_offset, target, row_key, log_file, log_offset, 'delete', '', ''
  FROM routed WHERE event_type = 'DELETE'
),
positioned AS (
  SELECT *, try_cast(split_part(log_file, '.', -1) AS BIGINT) AS file_no FROM muts
),
last_deletes AS (
  SELECT *, max(CASE WHEN kind = 'delete' THEN [file_no, log_offset] END)
              OVER (PARTITION BY target, row_key) AS deleted_at
  FROM positioned
),
snapshot AS (
  SELECT target, row_key, column_name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY target, row_key, column_name ORDER BY file_no DESC, log_offset DESC) AS rn
    FROM last_deletes
    WHERE kind = 'put' AND (deleted_at IS NULL OR [file_no, log_offset] > deleted_at)
  ) WHERE rn = 1
)
