-- every run date of the history, horizon 7 days
WITH span AS (SELECT min(CAST(updated_at AS DATE)) AS a, max(CAST(updated_at AS DATE)) AS b FROM candidate_history),
dranged AS (SELECT h.*, CAST(h.updated_at AS DATE) AS run_date, 300 AS thr FROM candidate_history h, span
            WHERE CAST(h.updated_at AS DATE) BETWEEN span.a AND span.b),
{daily_rank},
pl AS ({purchases}),
bought AS (SELECT DISTINCT t.run_date, t.customer_id, t.next_sku
           FROM dtop t JOIN pl p ON p.customer_id = t.customer_id AND p.sku = t.next_sku
            AND p.created_at >= CAST(t.run_date AS TIMESTAMP) AND p.created_at < CAST(t.run_date + 7 AS TIMESTAMP))
SELECT CAST(t.rank AS INTEGER) AS rank, count(*) AS items, count(b.next_sku) AS bought,
       CAST(count(b.next_sku) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS hit_rate
FROM dtop t LEFT JOIN bought b
  ON b.run_date = t.run_date AND b.customer_id = t.customer_id AND b.next_sku = t.next_sku
GROUP BY t.rank
