SELECT updated_at, CAST(updated_at AS DATE) AS batch_date, count(*) AS rows,
       count(DISTINCT customer_id) AS customers,
       updated_at > min(updated_at) OVER (PARTITION BY CAST(updated_at AS DATE)) AS rerun
FROM candidate_history WHERE updated_at IS NOT NULL GROUP BY updated_at
