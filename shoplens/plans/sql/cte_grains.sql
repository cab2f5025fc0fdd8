-- Each flagged click once per grain, with that grain's label and flag.
grained AS (
  SELECT f.*, g.grain,
         CASE g.grain WHEN 'hour' THEN hour WHEN 'day' THEN day ELSE month END AS period,
         CASE g.grain WHEN 'hour' THEN is_hour_new WHEN 'day' THEN is_day_new ELSE is_month_new END AS flag
  FROM flags f CROSS JOIN (VALUES ('hour'), ('day'), ('month')) AS g(grain)
)
