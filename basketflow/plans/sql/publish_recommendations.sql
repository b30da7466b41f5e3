-- stamped with the catch-up run of the order feed
WITH run AS (SELECT CAST(max(CAST(created_at AS DATE)) + 1 AS TIMESTAMP) + INTERVAL 2 HOUR AS as_of FROM shop_orders),
{import},
incoming AS (SELECT user_id, recommends FROM last)
{upsert}
