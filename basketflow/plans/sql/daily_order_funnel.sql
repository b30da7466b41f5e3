WITH heads AS (
  SELECT CAST(created_at AS DATE) AS d, count(DISTINCT order_id) AS orders,
         count(DISTINCT CASE WHEN status IS NOT NULL AND status NOT IN (0, 10)
                              AND source IN (1, 2, 13, 14, 15, 20, 21) THEN order_id END) AS kept
  FROM shop_orders GROUP BY 1),
paid AS (SELECT CAST(created_at AS DATE) AS d, count(*) AS paid_lines, count(DISTINCT customer_id) AS buyers
         FROM ({purchases}) GROUP BY 1)
SELECT h.d AS order_date, h.orders, h.kept AS kept_orders,
       coalesce(p.paid_lines, 0) AS paid_lines, coalesce(p.buyers, 0) AS buyers
FROM heads h LEFT JOIN paid p ON p.d = h.d
