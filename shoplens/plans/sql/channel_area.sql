SELECT channel_id, area, grain, period, CAST(sum(weight) AS BIGINT) AS pv, CAST(sum(flag) AS BIGINT) AS uv,
       CAST(sum(is_new) AS BIGINT) AS new_count,
       CAST(count(*) FILTER (WHERE is_new = 0 AND flag = 1) AS BIGINT) AS old_count
FROM grained
GROUP BY channel_id, area, grain, period
