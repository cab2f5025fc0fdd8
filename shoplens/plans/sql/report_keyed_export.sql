SELECT channel_id || ':' || area || ':' || period AS row_key,
       MAP {'channelId': channel_id, 'area': area, 'date': period, 'pv': CAST(pv AS VARCHAR),
            'uv': CAST(uv AS VARCHAR), 'newCount': CAST(new_count AS VARCHAR), 'oldCount': CAST(old_count AS VARCHAR)} AS cells
FROM (
  SELECT channel_id, area, grain, period, sum(weight) AS pv, sum(flag) AS uv, sum(is_new) AS new_count,
         count(*) FILTER (WHERE is_new = 0 AND flag = 1) AS old_count
  FROM grained GROUP BY channel_id, area, grain, period
)
