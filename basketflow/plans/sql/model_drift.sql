WITH cur AS (
  SELECT sku, next_sku, min(rn) AS r
  FROM (SELECT sku, next_sku, row_number() OVER (PARTITION BY sku ORDER BY frequency DESC NULLS FIRST, next_sku ASC) AS rn
        FROM item_model)
  WHERE rn <= 20 AND next_sku IS NOT NULL GROUP BY sku, next_sku),
rebuilt AS ({statement:build_item_model}),
new AS (
  SELECT sku, next_sku, min(rn) AS r
  FROM (SELECT sku, next_sku, row_number() OVER (PARTITION BY sku ORDER BY frequency DESC NULLS FIRST, next_sku ASC) AS rn
        FROM rebuilt)
  WHERE rn <= 20 AND next_sku IS NOT NULL GROUP BY sku, next_sku),
j AS (
  SELECT coalesce(c.sku, n.sku) AS sku, coalesce(c.next_sku, n.next_sku) AS next_sku, c.r AS cr, n.r AS nr
  FROM cur c FULL OUTER JOIN new n ON c.sku = n.sku AND c.next_sku = n.next_sku),
agg AS (
  SELECT sku, count(cr) AS cs, count(nr) AS ns,
         count(CASE WHEN cr IS NOT NULL AND nr IS NOT NULL THEN 1 END) AS shared,
         max(CASE WHEN cr = 1 THEN next_sku END) AS cur_top, max(CASE WHEN nr = 1 THEN next_sku END) AS new_top
  FROM j GROUP BY sku)
SELECT sku, cs AS current_successors, ns AS new_successors, shared,
       CAST(shared AS DOUBLE) / CAST(cs + ns - shared AS DOUBLE) AS jaccard,
       cur_top = new_top AS same_top
FROM agg
