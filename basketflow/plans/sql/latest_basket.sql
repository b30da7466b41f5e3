WITH pl AS ({purchases})
SELECT order_id, customer_id, created_at, sku, name, quantity, amount, net_amount, source
FROM (SELECT *, max(created_at) OVER (PARTITION BY customer_id) AS mx FROM pl)
WHERE created_at = mx
