WITH per_user AS (
  SELECT site_id, user_id, count(*) AS n,
         sum(CASE WHEN recommends IS NULL OR trim(recommends, ' ') = '' OR recommends = '0' THEN 1 ELSE 0 END) AS empty,
         sum(CASE WHEN status IS DISTINCT FROM 1 THEN 1 ELSE 0 END) AS disabled
  FROM serving GROUP BY site_id, user_id)
SELECT site_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(user_id) AS BIGINT) AS users,
       CAST(sum(CASE WHEN n >= 2 AND user_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS repeated_users,
       CAST(sum(empty) AS BIGINT) AS empty_lists, CAST(sum(disabled) AS BIGINT) AS disabled
FROM per_user GROUP BY site_id
