-- every run date whose one-day window can hold orders
WITH span AS (SELECT min(CAST(created_at AS DATE)) + 1 AS a, max(CAST(created_at AS DATE)) + 1 AS b FROM shop_orders),
days AS (SELECT CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS run_date FROM span),
pl AS (SELECT *, CAST(created_at AS DATE) + 1 AS run_date FROM ({purchases})),
basket AS (SELECT * FROM (SELECT *, max(created_at) OVER (PARTITION BY run_date, customer_id) AS mx FROM pl) WHERE created_at = mx),
per AS (SELECT run_date, customer_id, bool_or(sku IN (SELECT sku FROM item_model)) AS k FROM basket GROUP BY 1, 2),
counts AS (SELECT run_date, count(*) AS buyers, sum(CASE WHEN k THEN 1 ELSE 0 END) AS covered FROM per GROUP BY 1)
SELECT d.run_date, CAST(coalesce(c.buyers, 0) AS BIGINT) AS buyers, CAST(coalesce(c.covered, 0) AS BIGINT) AS covered,
       CASE WHEN coalesce(c.buyers, 0) > 0 THEN CAST(c.covered AS DOUBLE) / CAST(c.buyers AS DOUBLE) END AS coverage
FROM days d LEFT JOIN counts c ON c.run_date = d.run_date
