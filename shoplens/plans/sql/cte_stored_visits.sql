-- Usable stored last visits and their UTC labels.
stored AS (
  SELECT row_key,
         strftime(make_timestamp(CAST(cells['lastVisitedTime'] AS BIGINT) * 1000), '%Y%m%d%H') AS s_hour
  FROM visit_history
  WHERE regexp_full_match(cells['lastVisitedTime'], '-?[0-9]+')
)
