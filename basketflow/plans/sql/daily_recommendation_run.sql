-- the catch-up run: its batch joins the run day's history, the day is ranked and published
WITH {catch_up_batch},
ranged AS (SELECT h.* FROM candidate_history h, run
           WHERE h.updated_at >= CAST(run.d AS TIMESTAMP) AND h.updated_at < CAST(run.d + 1 AS TIMESTAMP)
           UNION ALL SELECT * FROM batches),
{rank},
incoming AS (SELECT customer_id AS user_id, recommends FROM lists),
run2 AS (SELECT CAST(d AS TIMESTAMP) + INTERVAL 2 HOUR AS as_of FROM run)
SELECT s.site_id, s.user_id,
       CASE WHEN i.user_id IS NOT NULL THEN i.recommends ELSE s.recommends END AS recommends,
       s.status,
       CASE WHEN i.user_id IS NOT NULL THEN run2.as_of ELSE s.update_date END AS update_date
FROM serving s LEFT JOIN incoming i ON s.user_id = i.user_id, run2
UNION ALL
SELECT 1, i.user_id, i.recommends, 1, run2.as_of
FROM incoming i, run2
WHERE NOT EXISTS (SELECT 1 FROM serving s WHERE s.user_id = i.user_id)
