WITH pl AS ({purchases}),
b AS (SELECT DISTINCT customer_id, created_at, sku FROM pl),
t AS (SELECT DISTINCT customer_id, created_at FROM b),
tn AS (SELECT customer_id, created_at,
              lead(created_at) OVER (PARTITION BY customer_id ORDER BY created_at) AS next_at FROM t),
bs AS (SELECT b.customer_id, b.created_at, b.sku, tn.next_at FROM b JOIN tn USING (customer_id, created_at)),
per_sku AS (SELECT sku, count(*) AS support, count(next_at) AS not_last_count FROM bs GROUP BY sku),
pairs AS (SELECT x.sku, y.sku AS next_sku, count(*) AS frequency
          FROM bs x JOIN b y ON x.customer_id = y.customer_id AND x.next_at = y.created_at
          GROUP BY x.sku, y.sku)
SELECT p.sku, s.support, s.not_last_count, p.next_sku, pr.name AS next_name, p.frequency,
       CAST(p.frequency AS DOUBLE) / CAST(s.not_last_count AS DOUBLE) AS score
FROM pairs p JOIN per_sku s ON p.sku = s.sku LEFT JOIN products pr ON pr.sku = p.next_sku
