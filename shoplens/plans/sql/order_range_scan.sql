SELECT row_key, cells FROM order_replica WHERE row_key >= '2' AND row_key < '3'
