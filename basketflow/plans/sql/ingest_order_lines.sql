SELECT l.order_id, l.sku, l.quantity, l.amount,
       CASE WHEN l.order_id IS NULL OR l.sku IS NULL THEN 'null_key'
            WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) THEN 'unknown_order'
            WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = l.sku) THEN 'unknown_sku'
            WHEN l.amount IS NULL OR l.amount <= 0 THEN 'not_paid' END AS reason
FROM order_lines l
