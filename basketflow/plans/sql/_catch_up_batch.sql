-- the catch-up run's batch: the day after the newest order date, stamped at 02:00
run AS (SELECT CAST(max(CAST(created_at AS DATE)) + 1 AS DATE) AS d FROM shop_orders),
rp AS (SELECT p.* FROM ({run_purchases}) p, run WHERE p.run_date = run.d),
{run_batches}
