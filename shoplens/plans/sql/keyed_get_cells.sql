SELECT k.row_key,
       coalesce(map_from_entries(list({'k': e.key, 'v': e.value}) FILTER (WHERE e.key IS NOT NULL)), MAP {}::MAP(VARCHAR, VARCHAR)) AS cells
FROM visitor_keys k
LEFT JOIN (
  SELECT h.row_key, unnest(map_entries(h.cells)) AS e FROM visit_history h
) x ON x.row_key = k.row_key AND x.e.key IN ('userid', 'channelid', 'lastVisitedTime') AND coalesce(x.e.value, '') <> ''
GROUP BY k.row_key
