SELECT DISTINCT customer_id, order_id, sku, name, support, model_sku, not_last_count, next_sku, next_name,
       frequency, score, updated_at
FROM (SELECT *, max(updated_at) OVER (PARTITION BY customer_id, CAST(updated_at AS DATE)) AS newest
      FROM candidate_history WHERE customer_id IS NOT NULL AND next_sku IS NOT NULL)
WHERE updated_at = newest
