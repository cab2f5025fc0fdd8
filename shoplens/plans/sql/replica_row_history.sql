, kept AS (
  SELECT DISTINCT ON (target, row_key, file_no, log_offset) *, event_type = 'DELETE' AS deleted
  FROM (SELECT *, try_cast(split_part(log_file, '.', -1) AS BIGINT) AS file_no FROM routed)
  WHERE event_type <> 'UPDATE' OR len(list_filter(columns, lambda c: c.changed)) > 0
),
ordered AS (
  SELECT *, sum(CAST(NOT deleted AS INT)) OVER w AS version, lead(execute_time) OVER w AS valid_to, lead(true) OVER w IS NULL AS is_current,
         sum(CAST(deleted AS INT)) OVER w AS deletes
  FROM kept WINDOW w AS (PARTITION BY target, row_key ORDER BY file_no, log_offset)
),
written AS (
  SELECT target, row_key, deletes, version, u.c.name AS name, u.c.value AS value
  FROM (SELECT *, unnest(columns) AS c FROM ordered WHERE NOT deleted) u WHERE event_type = 'INSERT' OR u.c.changed
),
held AS (
  SELECT o.target, o.row_key, o.version, w.name, arg_max(struct_pack(v := w.value), w.version).v AS value
  FROM ordered o JOIN written w ON w.target = o.target AND w.row_key = o.row_key AND w.deletes = o.deletes AND w.version <= o.version
  WHERE NOT o.deleted GROUP BY ALL
)
SELECT target, row_key, CAST(version AS BIGINT) AS version, map_from_entries(list((name, value) ORDER BY name)) AS cells,
       any_value(execute_time) AS valid_from, any_value(valid_to) AS valid_to, any_value(is_current) AS is_current
FROM held JOIN ordered USING (target, row_key, version) WHERE NOT deleted
GROUP BY target, row_key, version
