-- Every click topic row with its envelope and message checked member by member.
click_json AS (
  SELECT topic_partition, topic_offset, value,
         CASE WHEN json_valid(value) THEN value END AS env_json
  FROM click_topic
),
click_env AS (
  SELECT *, CASE WHEN json_type(env_json) = 'OBJECT' THEN env_json END AS env
  FROM click_json
),
click_msg AS (
  SELECT *,
         CASE WHEN json_type(env, '$.message') = 'VARCHAR' THEN env ->> '$.message' END AS msg_text
  FROM click_env
),
click_msg_json AS (
  SELECT *, CASE WHEN json_valid(msg_text) THEN msg_text END AS msg_json
  FROM click_msg
),
click_parts AS (
  SELECT *,
         CASE WHEN json_type(msg_json) = 'OBJECT' THEN msg_json END AS msg
  FROM click_msg_json
),
click_reasons AS (
  SELECT *,
         CASE
           WHEN env IS NULL THEN 'bad_envelope'
           WHEN coalesce(json_type(env, '$.timestamp') NOT IN ('UBIGINT', 'BIGINT'), true) THEN 'no_timestamp'
           WHEN coalesce(json_type(env, '$.count') NOT IN ('UBIGINT', 'BIGINT'), true) THEN 'no_count'
           WHEN msg IS NULL THEN 'bad_message'
           WHEN coalesce(regexp_full_match(msg ->> '$.userID',
                  '[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), true)
             THEN 'no_user'
           WHEN coalesce(regexp_full_match(msg ->> '$.channelID',
                  '[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), true)
             THEN 'no_channel'
         END AS reason
  FROM click_parts
)
