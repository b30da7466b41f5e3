WITH span AS (SELECT min(CAST(updated_at AS DATE)) AS a, max(CAST(updated_at AS DATE)) AS b FROM candidate_history),
dranged AS (SELECT h.*, CAST(h.updated_at AS DATE) AS run_date, 300 AS thr FROM candidate_history h, span
            WHERE CAST(h.updated_at AS DATE) BETWEEN span.a AND span.b),
{daily_rank},
basket AS (SELECT DISTINCT run_date, customer_id, sku FROM dscored),
marked AS (SELECT t.run_date, t.customer_id, t.rank, b.sku IS NOT NULL AS rebuy
           FROM dtop t LEFT JOIN basket b
             ON b.run_date = t.run_date AND b.customer_id = t.customer_id AND b.sku = t.next_sku),
per_list AS (SELECT run_date, customer_id, count(*) AS n, sum(CASE WHEN rebuy THEN 1 ELSE 0 END) AS r,
                    max(CASE WHEN rebuy AND rank = 1 THEN 1 ELSE 0 END) AS top
             FROM marked GROUP BY run_date, customer_id)
SELECT run_date, count(*) AS listed, CAST(sum(n) AS BIGINT) AS slots, CAST(sum(r) AS BIGINT) AS rebuy_slots,
       CAST(sum(r) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS rebuy_share,
       count(CASE WHEN r > 0 THEN 1 END) AS lists_with_rebuy, count(CASE WHEN top = 1 THEN 1 END) AS top_rebuys
FROM per_list GROUP BY run_date
