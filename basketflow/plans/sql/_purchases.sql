-- valid purchase lines of all time
SELECT o.order_id, o.customer_id, o.created_at, l.sku, p.name, l.quantity, l.amount,
       o.net_amount, o.source
FROM shop_orders o
JOIN order_lines l ON o.order_id = l.order_id
JOIN products p ON l.sku = p.sku
WHERE o.status IS NOT NULL AND o.status NOT IN (0, 10)
  AND o.source IN (1, 2, 13, 14, 15, 20, 21)
  AND l.amount > 0
