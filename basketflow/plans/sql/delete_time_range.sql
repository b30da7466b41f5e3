-- default range: the newest run day of the history
WITH b AS (SELECT max(CAST(updated_at AS DATE)) AS d FROM candidate_history)
SELECT h.* FROM candidate_history h, b
WHERE NOT coalesce(h.updated_at >= CAST(b.d AS TIMESTAMP) AND h.updated_at < CAST(b.d + 1 AS TIMESTAMP), false)
