WITH {import},
counts AS (SELECT user_id, count(*) AS n FROM serving GROUP BY user_id)
SELECT l.user_id, CASE WHEN c.n IS NULL THEN 'insert' ELSE 'update' END AS action,
       CAST(coalesce(c.n, 1) AS BIGINT) AS rows_changed, l.recommends
FROM last l LEFT JOIN counts c ON l.user_id = c.user_id
