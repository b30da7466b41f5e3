WITH {latest_batch}
SELECT * FROM latest
