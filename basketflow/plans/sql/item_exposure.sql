WITH {latest_batch}
SELECT next_sku, count(*) AS lists, CAST(sum(CASE WHEN rank = 1 THEN 1 ELSE 0 END) AS BIGINT) AS top1,
       avg(CAST(rank AS DOUBLE)) AS mean_rank
FROM ranked GROUP BY next_sku
