-- newest batch per customer over the whole history
latest AS (
  SELECT customer_id, order_id, sku, name, support, model_sku, not_last_count, next_sku, next_name,
         frequency, score, updated_at
  FROM (SELECT *, max(updated_at) OVER (PARTITION BY customer_id) AS newest
        FROM candidate_history
        WHERE updated_at IS NOT NULL AND customer_id IS NOT NULL AND next_sku IS NOT NULL)
  WHERE updated_at = newest),
best AS (
  SELECT customer_id, next_sku, weight, order_id, sku FROM (
    SELECT customer_id, next_sku, weight, order_id, sku,
           row_number() OVER (PARTITION BY customer_id, next_sku
                              ORDER BY weight DESC NULLS FIRST, order_id ASC, sku ASC) AS rn
    FROM (SELECT *, CASE WHEN support <= 300 THEN score * support / CAST(300 AS DOUBLE) ELSE score END AS weight
          FROM latest))
  WHERE rn = 1),
ranked AS (
  SELECT customer_id, CAST(rank AS INTEGER) AS rank, next_sku, weight FROM (
    SELECT customer_id, next_sku, weight,
           row_number() OVER (PARTITION BY customer_id ORDER BY weight DESC NULLS FIRST, next_sku ASC) AS rank
    FROM best)
  WHERE rank <= 30)
