WITH span AS (SELECT min(CAST(updated_at AS DATE)) AS a, max(CAST(updated_at AS DATE)) AS b FROM candidate_history),
dranged AS (SELECT h.*, CAST(h.updated_at AS DATE) AS run_date, 300 AS thr FROM candidate_history h, span
            WHERE CAST(h.updated_at AS DATE) BETWEEN span.a - 1 AND span.b),
{daily_rank}
SELECT t.run_date, count(*) AS listed, count(y.customer_id) AS repeat,
       CAST(sum(CASE WHEN y.customer_id IS NOT NULL AND y.recommends <> t.recommends THEN 1 ELSE 0 END) AS BIGINT) AS changed,
       count(*) - count(y.customer_id) AS new_customers
FROM dlists t LEFT JOIN dlists y ON y.customer_id = t.customer_id AND y.run_date = t.run_date - 1, span
WHERE t.run_date BETWEEN span.a AND span.b
GROUP BY t.run_date
