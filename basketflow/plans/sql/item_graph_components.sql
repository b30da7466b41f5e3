WITH RECURSIVE top AS (SELECT sku, next_sku FROM (
               SELECT *, row_number() OVER (PARTITION BY sku ORDER BY frequency DESC NULLS FIRST, next_sku ASC) AS rn
               FROM item_model) WHERE rn <= 20),
edges AS (SELECT sku AS a, next_sku AS b FROM top WHERE next_sku IS NOT NULL AND sku <> next_sku
          UNION SELECT next_sku, sku FROM top WHERE next_sku IS NOT NULL AND sku <> next_sku),
nodes AS (SELECT sku AS n FROM top UNION SELECT next_sku FROM top WHERE next_sku IS NOT NULL),
reach(n, m) AS (SELECT n, n FROM nodes UNION SELECT r.n, e.b FROM reach r JOIN edges e ON r.m = e.a),
comp AS (SELECT n, min(m) AS component FROM reach GROUP BY n)
SELECT n AS sku, component, count(*) OVER (PARTITION BY component) AS size FROM comp
