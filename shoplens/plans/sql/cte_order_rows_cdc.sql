-- Order rows of the order table replicated from its changes.
order_rows AS (
  SELECT row_key, map_from_entries(list({'k': column_name, 'v': value})) AS cells
  FROM snapshot WHERE target = 'mysql.mall.orders' GROUP BY row_key
)
