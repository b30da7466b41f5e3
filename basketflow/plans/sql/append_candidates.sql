WITH {catch_up_batch}
SELECT *, CAST(updated_at AS DATE) AS batch_date FROM (
  SELECT * FROM candidate_history UNION ALL SELECT * FROM batches)
