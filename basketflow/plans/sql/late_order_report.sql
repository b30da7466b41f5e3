WITH per_order AS (SELECT order_id, min(ingested_at) AS first_seen FROM shop_orders GROUP BY order_id),
pairs AS (SELECT DISTINCT order_id, CAST(created_at AS DATE) AS order_date FROM shop_orders)
SELECT order_date, count(*) AS orders,
       CAST(sum(CASE WHEN first_seen >= CAST(order_date + 1 AS TIMESTAMP) + INTERVAL 2 HOUR THEN 1 ELSE 0 END) AS BIGINT) AS late_orders
FROM pairs JOIN per_order USING (order_id)
GROUP BY order_date
