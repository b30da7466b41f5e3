-- the catch-up run: stamped at 02:00 on the day after the newest order date
WITH run AS (SELECT CAST(max(CAST(created_at AS DATE)) + 1 AS TIMESTAMP) AS m FROM shop_orders),
pl AS (SELECT p.* FROM ({purchases}) p, run WHERE p.created_at >= run.m - INTERVAL 1 DAY AND p.created_at < run.m),
basket AS (SELECT * FROM (SELECT *, max(created_at) OVER (PARTITION BY customer_id) AS mx FROM pl) WHERE created_at = mx),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY frequency DESC NULLS FIRST, next_sku ASC) AS rn
                       FROM item_model) WHERE rn <= 20)
SELECT b.customer_id, b.order_id, b.sku, b.name, t.support, t.sku AS model_sku, t.not_last_count,
       t.next_sku, t.next_name, t.frequency, t.score, run.m + INTERVAL 2 HOUR AS updated_at
FROM basket b JOIN top t ON b.sku = t.sku, run
