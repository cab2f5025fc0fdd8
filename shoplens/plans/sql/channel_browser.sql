SELECT channel_id, browser, hour, CAST(sum(weight) AS BIGINT) AS pv, CAST(sum(is_hour_new) AS BIGINT) AS uv,
       CAST(sum(is_new) AS BIGINT) AS new_count,
       CAST(count(*) FILTER (WHERE is_new = 0 AND is_hour_new = 1) AS BIGINT) AS old_count
FROM flags
GROUP BY channel_id, browser, hour
