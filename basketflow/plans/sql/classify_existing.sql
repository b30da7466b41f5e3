WITH {import}
SELECT l.user_id, l.recommends, EXISTS (SELECT 1 FROM serving s WHERE s.user_id = l.user_id) AS is_existing
FROM last l
