SELECT channel_id, CAST(sum(weight) AS BIGINT) AS visits FROM clicks GROUP BY channel_id
