-- rows of the shared guest account and all others, per table
WITH owners AS (
  SELECT 'candidate_history' AS table_name, customer_id AS owner FROM candidate_history
  UNION ALL SELECT 'serving', user_id FROM serving
  UNION ALL SELECT 'list_lines', CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END
            FROM (SELECT trim(string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9))[1], ' ') AS id
                  FROM list_lines)),
names AS (SELECT unnest(['candidate_history', 'list_lines', 'serving']) AS table_name)
SELECT n.table_name, count(*) FILTER (WHERE owner = 9990001) AS removed,
       count(*) FILTER (WHERE o.table_name IS NOT NULL AND owner IS DISTINCT FROM 9990001) AS kept
FROM names n LEFT JOIN owners o ON n.table_name = o.table_name GROUP BY n.table_name
