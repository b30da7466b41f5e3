WITH good AS (SELECT DISTINCT * FROM shop_orders
              WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND created_at IS NOT NULL),
top AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST) AS rk FROM good)
        WHERE rk = 1),
single AS (SELECT order_id FROM top GROUP BY order_id HAVING count(*) = 1)
SELECT order_id, customer_id, created_at, status, source, net_amount, ingested_at
FROM top WHERE order_id IN (SELECT order_id FROM single)
