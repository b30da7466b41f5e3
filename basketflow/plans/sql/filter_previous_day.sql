-- the catch-up run: the day after the newest order date
WITH run AS (SELECT CAST(max(CAST(created_at AS DATE)) + 1 AS TIMESTAMP) AS m FROM shop_orders)
SELECT o.* FROM shop_orders o, run
WHERE o.created_at >= run.m - INTERVAL 1 DAY AND o.created_at < run.m
