WITH {catch_up_batch}
SELECT h.* FROM candidate_history h, run
WHERE h.updated_at IS NULL OR h.updated_at < CAST(run.d AS TIMESTAMP) OR h.updated_at >= CAST(run.d + 1 AS TIMESTAMP)
UNION ALL SELECT * FROM batches
