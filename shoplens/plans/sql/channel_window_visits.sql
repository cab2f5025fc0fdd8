SELECT channel_id,
       make_timestamp((epoch_ms(event_time) // 3000) * 3000 * 1000) AS window_start,
       make_timestamp(((epoch_ms(event_time) // 3000) * 3000 + 3000) * 1000) AS window_end,
       CAST(sum(weight) AS BIGINT) AS visits
FROM clicks
GROUP BY 1, 2, 3
