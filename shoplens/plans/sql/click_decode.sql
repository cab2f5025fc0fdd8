SELECT topic_partition, topic_offset,
       make_timestamp(CAST(env ->> '$.timestamp' AS BIGINT) * 1000) AS event_time,
       CAST(env ->> '$.count' AS BIGINT) AS weight,
       msg ->> '$.channelID' AS channel_id, msg ->> '$.userID' AS user_id,
       msg ->> '$.categoryID' AS category_id, msg ->> '$.produceID' AS product_id,
       msg ->> '$.country' AS country, msg ->> '$.province' AS province, msg ->> '$.city' AS city,
       msg ->> '$.network' AS network, msg ->> '$.source' AS source, msg ->> '$.browserType' AS browser,
       make_timestamp(try_cast(msg ->> '$.entryTime' AS BIGINT) * 1000) AS entry_time,
       make_timestamp(try_cast(msg ->> '$.leaveTime' AS BIGINT) * 1000) AS leave_time
FROM click_reasons
WHERE reason IS NULL
