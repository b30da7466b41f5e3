WITH {latest_batch}
SELECT * FROM ranked
