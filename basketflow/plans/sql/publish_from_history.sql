-- default range: the newest run day of the history, stamped at 02:00 that day
WITH b AS (SELECT max(CAST(updated_at AS DATE)) AS d FROM candidate_history),
run AS (SELECT CAST(d AS TIMESTAMP) + INTERVAL 2 HOUR AS as_of FROM b),
ranged AS (SELECT h.* FROM candidate_history h, b
           WHERE h.updated_at >= CAST(b.d AS TIMESTAMP) AND h.updated_at < CAST(b.d + 1 AS TIMESTAMP)),
{rank},
incoming AS (SELECT customer_id AS user_id, recommends FROM lists)
{upsert}
