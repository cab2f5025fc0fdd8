SELECT ad_campaign AS ad_campaigns, ad_media, strftime(event_time, '%Y%m%d') AS day,
       count(*) AS events,
       CAST(sum(CASE WHEN coalesce(regexp_full_match(click_user_id,
            '[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*'), true) THEN 0 ELSE 1 END) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN user_id IS NULL OR user_id NOT IN (SELECT split_part(row_key, ':', 1) FROM visit_history)
                THEN 1 ELSE 0 END) AS BIGINT) AS new_user_events
FROM ads_timed
GROUP BY 1, 2, 3
