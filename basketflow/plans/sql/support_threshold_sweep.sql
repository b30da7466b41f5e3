-- every run date of the history, horizon 7 days, thresholds 50 to 1000
WITH span AS (SELECT min(CAST(updated_at AS DATE)) AS a, max(CAST(updated_at AS DATE)) AS b FROM candidate_history),
thresholds AS (SELECT * FROM (VALUES (50), (100), (200), (300), (500), (1000)) AS v(thr)),
dranged AS (SELECT h.*, CAST(h.updated_at AS DATE) AS run_date, t.thr FROM candidate_history h, span, thresholds t
            WHERE CAST(h.updated_at AS DATE) BETWEEN span.a AND span.b),
{daily_rank},
{hits},
agg AS (SELECT thr, count(*) AS customers, sum(CASE WHEN is_hit THEN 1 ELSE 0 END) AS hits FROM per_list GROUP BY thr)
SELECT CAST(t.thr AS INTEGER) AS threshold, CAST(coalesce(a.customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(a.hits, 0) AS BIGINT) AS hits,
       CASE WHEN coalesce(a.customers, 0) > 0 THEN CAST(a.hits AS DOUBLE) / CAST(a.customers AS DOUBLE) END AS hit_rate
FROM thresholds t LEFT JOIN agg a ON a.thr = t.thr
