-- Distinct visit-history keys of the valid clicks.
visitor_keys AS (SELECT DISTINCT user_id || ':' || channel_id AS row_key FROM clicks)
