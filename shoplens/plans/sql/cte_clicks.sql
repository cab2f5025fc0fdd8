-- Valid clicks with their UTC labels.
clicks AS (
  SELECT topic_partition, topic_offset,
         make_timestamp(CAST(env ->> '$.timestamp' AS BIGINT) * 1000) AS event_time,
         CAST(env ->> '$.count' AS BIGINT) AS weight,
         try_cast(msg ->> '$.entryTime' AS BIGINT) AS entry_ms, try_cast(msg ->> '$.leaveTime' AS BIGINT) AS leave_ms,
         msg ->> '$.channelID' AS channel_id, msg ->> '$.userID' AS user_id,
         concat_ws('', msg ->> '$.country', msg ->> '$.province', msg ->> '$.city') AS area,
         msg ->> '$.network' AS network, msg ->> '$.source' AS source, msg ->> '$.browserType' AS browser,
         strftime(make_timestamp(CAST(env ->> '$.timestamp' AS BIGINT) * 1000), '%Y%m%d%H') AS hour,
         left(strftime(make_timestamp(CAST(env ->> '$.timestamp' AS BIGINT) * 1000), '%Y%m%d%H'), 8) AS day,
         left(strftime(make_timestamp(CAST(env ->> '$.timestamp' AS BIGINT) * 1000), '%Y%m%d%H'), 6) AS month
  FROM click_reasons
  WHERE reason IS NULL
)
