SELECT topic_partition, topic_offset, event_time, time_text, ad_id, advertiser_id, host, device_type,
       ad_source, ad_media, ad_campaign AS ad_campaigns, city, user_id, click_user_id,
       CAST(user_id IS NULL OR user_id NOT IN (SELECT split_part(row_key, ':', 1) FROM visit_history) AS BIGINT) AS is_new,
       CAST(NOT coalesce(regexp_full_match(click_user_id,
            '[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), true) AS BIGINT) AS click_cnt
FROM ads_timed
