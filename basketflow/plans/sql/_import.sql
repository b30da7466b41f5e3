-- list lines split into user id and list; "good" marks usable lines
parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS user_id,
         f[2] AS recommends
  FROM (SELECT *, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
        FROM list_lines)),
good AS (SELECT user_id, recommends, file_name, line_no FROM parsed
         WHERE user_id IS NOT NULL AND recommends IS NOT NULL AND length(recommends) > 0),
last AS (
  SELECT user_id, recommends, file_name, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) AS rn FROM good)
  WHERE rn = 1)
