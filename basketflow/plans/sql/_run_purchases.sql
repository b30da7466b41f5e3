-- valid purchase lines keyed by the run that reads them: the day after their order date,
-- with the order row's arrival time
SELECT o.order_id, o.customer_id, o.created_at, l.sku, p.name, o.ingested_at,
       CAST(o.created_at AS DATE) + 1 AS run_date,
       CAST(CAST(o.created_at AS DATE) + 1 AS TIMESTAMP) + INTERVAL 2 HOUR AS run_at
FROM shop_orders o
JOIN order_lines l ON o.order_id = l.order_id
JOIN products p ON l.sku = p.sku
WHERE o.status IS NOT NULL AND o.status NOT IN (0, 10)
  AND o.source IN (1, 2, 13, 14, 15, 20, 21)
  AND l.amount > 0
