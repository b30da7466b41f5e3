WITH {latest_batch}
SELECT * FROM best
