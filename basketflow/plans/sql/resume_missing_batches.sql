-- run days of the history's span without any batch
WITH span AS (SELECT min(CAST(updated_at AS DATE)) AS a, max(CAST(updated_at AS DATE)) AS b FROM candidate_history),
present AS (SELECT DISTINCT CAST(updated_at AS DATE) AS d FROM candidate_history WHERE updated_at IS NOT NULL),
rp AS (SELECT p.* FROM ({run_purchases}) p, span
       WHERE p.run_date BETWEEN span.a AND span.b AND p.run_date NOT IN (SELECT d FROM present)),
{run_batches}
SELECT * FROM batches
