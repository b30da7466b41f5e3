WITH span AS (SELECT min(CAST(created_at AS DATE)) + 1 AS a, max(CAST(created_at AS DATE)) + 1 AS b FROM shop_orders),
rp AS (SELECT p.* FROM ({run_purchases}) p, span
       WHERE p.run_date BETWEEN span.a AND span.b AND p.ingested_at < p.run_at),
{run_batches}
SELECT * FROM batches
