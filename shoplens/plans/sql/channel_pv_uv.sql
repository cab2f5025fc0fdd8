SELECT channel_id, grain, period, CAST(sum(weight) AS BIGINT) AS pv, CAST(sum(flag) AS BIGINT) AS uv
FROM grained
GROUP BY channel_id, grain, period
