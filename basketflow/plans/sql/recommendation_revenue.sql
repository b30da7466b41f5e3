-- sales of the cleaned feed, each with the list its customer had at that time
WITH dranged AS (SELECT h.*, h.updated_at AS run_date, 300 AS thr FROM candidate_history h WHERE updated_at IS NOT NULL),
{daily_rank},
feed AS ({statement:ingest_shop_orders}),
sales AS (SELECT o.customer_id, o.created_at, l.sku, l.amount
          FROM feed o JOIN order_lines l ON o.order_id = l.order_id JOIN products p ON l.sku = p.sku
          WHERE o.status NOT IN (0, 10) AND o.source IN (1, 2, 13, 14, 15, 20, 21) AND l.amount > 0),
held AS (SELECT s.*, l.run_date AS listed_at
         FROM sales s ASOF LEFT JOIN dlists l ON s.customer_id = l.customer_id AND s.created_at >= l.run_date)
SELECT CAST(h.created_at AS DATE) AS order_date, count(*) AS sale_lines, sum(h.amount) AS amount,
       count(t.next_sku) AS credited_lines, coalesce(sum(CASE WHEN t.next_sku IS NOT NULL THEN h.amount END), 0) AS credited_amount
FROM held h LEFT JOIN dtop t ON t.customer_id = h.customer_id AND t.run_date = h.listed_at AND t.next_sku = h.sku
GROUP BY 1
