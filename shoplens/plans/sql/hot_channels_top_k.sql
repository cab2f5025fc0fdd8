SELECT CAST(row_number() OVER (ORDER BY visits DESC, channel_id) AS INT) AS rank, channel_id, visits
FROM (SELECT channel_id, CAST(sum(weight) AS BIGINT) AS visits FROM clicks GROUP BY channel_id)
QUALIFY rank <= 5
