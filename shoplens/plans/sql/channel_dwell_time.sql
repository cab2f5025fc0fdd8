SELECT channel_id, grain, period, CAST(sum(weight) AS BIGINT) AS pv,
       CAST(count(*) FILTER (WHERE leave_ms >= entry_ms) AS BIGINT) AS stays,
       CAST(coalesce(sum(leave_ms - entry_ms) FILTER (WHERE leave_ms >= entry_ms), 0) AS BIGINT) AS dwell_ms,
       max(leave_ms - entry_ms) FILTER (WHERE leave_ms >= entry_ms) AS longest_ms
FROM grained
GROUP BY channel_id, grain, period
