SELECT coalesce(s.row_key, d.row_key) AS row_key,
       coalesce(d.channel_id, s.cells['channelId']) AS channel_id,
       coalesce(d.period, s.cells['yearMonthDayHour']) AS period,
       CAST(CASE WHEN regexp_full_match(s.cells['pv'], '-?[0-9]+') THEN CAST(s.cells['pv'] AS BIGINT) ELSE 0 END
            + coalesce(d.pv, 0) AS BIGINT) AS pv,
       CAST(CASE WHEN regexp_full_match(s.cells['uv'], '-?[0-9]+') THEN CAST(s.cells['uv'] AS BIGINT) ELSE 0 END
            + coalesce(d.uv, 0) AS BIGINT) AS uv
FROM (SELECT row_key, cells FROM stored_counters WHERE table_name = 'channel_pvuv') s
FULL JOIN (
  SELECT channel_id || ':' || period AS row_key, channel_id, period, sum(weight) AS pv, sum(flag) AS uv
  FROM grained GROUP BY channel_id, grain, period
) d ON s.row_key = d.row_key
