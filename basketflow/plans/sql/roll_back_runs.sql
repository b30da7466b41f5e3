-- the newest run day is taken back, stamped with the catch-up run of the order feed
WITH run AS (SELECT CAST(max(CAST(created_at AS DATE)) + 1 AS TIMESTAMP) + INTERVAL 2 HOUR AS as_of FROM shop_orders),
bad AS (SELECT max(CAST(updated_at AS DATE)) AS day FROM candidate_history),
affected AS (SELECT DISTINCT customer_id FROM candidate_history, bad
             WHERE CAST(updated_at AS DATE) = day AND customer_id IS NOT NULL AND next_sku IS NOT NULL),
ranged AS (SELECT h.* FROM candidate_history h, bad WHERE CAST(updated_at AS DATE) IS DISTINCT FROM day),
{rank}
SELECT s.site_id, s.user_id, CASE WHEN a.customer_id IS NULL THEN s.recommends ELSE coalesce(l.recommends, '0') END AS recommends,
       s.status, CASE WHEN a.customer_id IS NULL THEN s.update_date ELSE (SELECT as_of FROM run) END AS update_date
FROM serving s LEFT JOIN affected a ON a.customer_id = s.user_id LEFT JOIN lists l ON l.customer_id = s.user_id
