WITH s AS (SELECT max(update_date) AS t FROM serving)
SELECT site_id,
       count(CASE WHEN status = 1 THEN 1 END) AS active_rows,
       count(CASE WHEN status = 1 AND update_date > s.t - INTERVAL 1 DAY THEN 1 END) AS refreshed_day,
       count(CASE WHEN status = 1 AND update_date <= s.t - INTERVAL 1 DAY
                   AND update_date > s.t - INTERVAL 7 DAY THEN 1 END) AS refreshed_week,
       count(CASE WHEN status = 1 AND update_date <= s.t - INTERVAL 7 DAY THEN 1 END) AS older,
       count(CASE WHEN status = 1 AND update_date IS NULL THEN 1 END) AS unstamped,
       min(CASE WHEN status = 1 THEN update_date END) AS oldest_update
FROM serving, s
GROUP BY site_id
