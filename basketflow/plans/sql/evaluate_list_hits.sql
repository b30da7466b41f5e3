-- every run date of the history, horizon 7 days
WITH span AS (SELECT min(CAST(updated_at AS DATE)) AS a, max(CAST(updated_at AS DATE)) AS b FROM candidate_history),
dranged AS (SELECT h.*, CAST(h.updated_at AS DATE) AS run_date, 300 AS thr FROM candidate_history h, span
            WHERE CAST(h.updated_at AS DATE) BETWEEN span.a AND span.b),
{daily_rank},
{hits}
SELECT run_date, count(*) AS customers, CAST(sum(CASE WHEN is_hit THEN 1 ELSE 0 END) AS BIGINT) AS hits,
       CAST(sum(CASE WHEN is_hit THEN 1 ELSE 0 END) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS hit_rate
FROM per_list GROUP BY run_date
