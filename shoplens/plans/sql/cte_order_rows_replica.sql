-- Order rows as the order job scans them.
order_rows AS (SELECT row_key, cells FROM order_replica)
