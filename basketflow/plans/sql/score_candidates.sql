SELECT *, CASE WHEN support <= 300 THEN score * support / CAST(300 AS DOUBLE) ELSE score END AS weight
FROM candidate_history
