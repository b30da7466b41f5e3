WITH pl AS ({purchases}),
basket AS (SELECT * FROM (SELECT *, max(created_at) OVER (PARTITION BY customer_id) AS mx FROM pl) WHERE created_at = mx),
topm AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY frequency DESC NULLS FIRST, next_sku ASC) AS rn
                        FROM item_model) WHERE rn <= 20),
ranged AS (SELECT b.customer_id, b.order_id, b.sku, t.support, t.next_sku, t.score, TIMESTAMP '1970-01-01' AS updated_at
           FROM basket b JOIN topm t ON b.sku = t.sku),
{rank}
SELECT customer_id, recommends FROM lists
