SELECT k.row_key, coalesce(h.cells['lastVisitedTime'], '') AS value
FROM visitor_keys k LEFT JOIN visit_history h ON h.row_key = k.row_key
