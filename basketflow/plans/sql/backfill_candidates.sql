-- every run day whose window holds orders
WITH span AS (SELECT min(CAST(created_at AS DATE)) + 1 AS a, max(CAST(created_at AS DATE)) + 1 AS b FROM shop_orders),
rp AS (SELECT p.* FROM ({run_purchases}) p, span WHERE p.run_date BETWEEN span.a AND span.b),
{run_batches}
SELECT h.* FROM candidate_history h, span
WHERE h.updated_at IS NULL OR h.updated_at < CAST(span.a AS TIMESTAMP) OR h.updated_at >= CAST(span.b + 1 AS TIMESTAMP)
UNION ALL SELECT * FROM batches
