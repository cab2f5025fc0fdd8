SELECT row_key, cells FROM visit_history
WHERE row_key NOT IN (SELECT user_id || ':' || channel_id FROM clicks WHERE user_id = '1')
