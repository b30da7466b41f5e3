WITH {import}
SELECT file_name, line_no, line, CASE WHEN user_id IS NULL THEN 'bad_id' ELSE 'no_list' END AS reason
FROM parsed
WHERE NOT (user_id IS NOT NULL AND recommends IS NOT NULL AND length(recommends) > 0)
