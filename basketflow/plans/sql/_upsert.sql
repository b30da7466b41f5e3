-- serving after upserting "incoming" (user_id, recommends) stamped run.as_of
SELECT s.site_id, s.user_id,
       CASE WHEN i.user_id IS NOT NULL THEN i.recommends ELSE s.recommends END AS recommends,
       s.status,
       CASE WHEN i.user_id IS NOT NULL THEN run.as_of ELSE s.update_date END AS update_date
FROM serving s LEFT JOIN incoming i ON s.user_id = i.user_id, run
UNION ALL
SELECT 1, i.user_id, i.recommends, 1, run.as_of
FROM incoming i, run
WHERE NOT EXISTS (SELECT 1 FROM serving s WHERE s.user_id = i.user_id)
