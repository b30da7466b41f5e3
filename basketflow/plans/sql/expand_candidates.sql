WITH pl AS ({purchases}),
basket AS (SELECT * FROM (SELECT *, max(created_at) OVER (PARTITION BY customer_id) AS mx FROM pl) WHERE created_at = mx),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY frequency DESC NULLS FIRST, next_sku ASC) AS rn
                       FROM item_model) WHERE rn <= 20)
SELECT b.customer_id, b.order_id, b.sku, b.name, t.support, t.not_last_count, t.next_sku, t.next_name,
       t.frequency, t.score
FROM basket b JOIN top t ON b.sku = t.sku
