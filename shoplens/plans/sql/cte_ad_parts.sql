-- Every ad topic row with its envelope and message checked.
ad_json AS (
  SELECT topic_partition, topic_offset, value, CASE WHEN json_valid(value) THEN value END AS env_json FROM ad_topic
),
ad_env AS (SELECT *, CASE WHEN json_type(env_json) = 'OBJECT' THEN env_json END AS env FROM ad_json),
ad_msg AS (
  SELECT *, CASE WHEN json_type(env, '$.message') = 'VARCHAR' THEN env ->> '$.message' END AS msg_text FROM ad_env
),
ad_msg_json AS (SELECT *, CASE WHEN json_valid(msg_text) THEN msg_text END AS msg_json FROM ad_msg),
ad_parts AS (
  SELECT *, CASE WHEN json_type(msg_json) = 'OBJECT' THEN msg_json END AS msg,
         CASE WHEN env IS NULL THEN 'bad_envelope'
              WHEN json_type(msg_json) IS DISTINCT FROM 'OBJECT' THEN 'bad_message' END AS reason
  FROM ad_msg_json
),
ads AS (
  SELECT topic_partition, topic_offset, msg ->> '$.timestamp' AS time_text,
         msg ->> '$.t_id' AS ad_id, msg ->> '$.corpurin' AS advertiser_id, msg ->> '$.host' AS host,
         msg ->> '$.device_type' AS device_type, msg ->> '$.ad_source' AS ad_source, msg ->> '$.ad_media' AS ad_media,
         msg ->> '$.ad_campaign' AS ad_campaign, msg ->> '$.city' AS city, msg ->> '$.user_id' AS user_id,
         msg ->> '$.click_user_id' AS click_user_id
  FROM ad_parts WHERE reason IS NULL
),
ads_timed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(CST|GMT\+08:00)')
        THEN try_strptime(left(time_text, 23), '%Y-%m-%dT%H:%M:%S.%g') - INTERVAL 8 HOUR
      WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}UTC')
        THEN try_strptime(left(time_text, 23), '%Y-%m-%dT%H:%M:%S.%g')
    END AS event_time
  FROM ads
)
