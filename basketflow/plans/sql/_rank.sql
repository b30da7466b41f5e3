-- lists of the newest batch per customer among the rows of "ranged"
scored AS (
  SELECT *, CASE WHEN support <= 300 THEN score * support / CAST(300 AS DOUBLE) ELSE score END AS weight
  FROM (SELECT *, max(updated_at) OVER (PARTITION BY customer_id) AS newest
        FROM ranged WHERE customer_id IS NOT NULL AND next_sku IS NOT NULL)
  WHERE updated_at = newest),
best AS (
  SELECT * FROM (SELECT customer_id, next_sku, weight, order_id, sku,
                        row_number() OVER (PARTITION BY customer_id, next_sku
                                           ORDER BY weight DESC NULLS FIRST, order_id ASC, sku ASC) AS rn
                 FROM scored) WHERE rn = 1),
top AS (
  SELECT * FROM (SELECT customer_id, next_sku, weight,
                        row_number() OVER (PARTITION BY customer_id ORDER BY weight DESC NULLS FIRST, next_sku ASC) AS rank
                 FROM best) WHERE rank <= 30),
lists AS (
  SELECT customer_id, string_agg(CAST(next_sku AS VARCHAR), ',' ORDER BY rank) AS recommends,
         CAST(count(*) AS INTEGER) AS n_items
  FROM top GROUP BY customer_id)
