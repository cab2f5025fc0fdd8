SELECT topic_partition, topic_offset, event_time, time_text, ad_id, advertiser_id, host, device_type,
       ad_source, ad_media, ad_campaign, city, user_id, click_user_id
FROM ads_timed
