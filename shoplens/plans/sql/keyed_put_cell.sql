SELECT coalesce(h.row_key, l.row_key) AS row_key,
       CASE WHEN l.row_key IS NULL THEN h.cells ELSE map_from_entries(list_concat(
         coalesce(list_filter(map_entries(h.cells), lambda e: e.key <> 'lastVisitedTime'), []),
         [{'key': 'lastVisitedTime', 'value': l.last_ms}])) END AS cells
FROM visit_history h FULL JOIN last_visits l ON h.row_key = l.row_key
