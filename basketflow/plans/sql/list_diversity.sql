WITH span AS (SELECT min(CAST(updated_at AS DATE)) AS a, max(CAST(updated_at AS DATE)) AS b FROM candidate_history),
dranged AS (SELECT h.*, CAST(h.updated_at AS DATE) AS run_date, 300 AS thr FROM candidate_history h, span
            WHERE CAST(h.updated_at AS DATE) BETWEEN span.a AND span.b),
{daily_rank},
per_item AS (SELECT run_date, next_sku, count(*) AS n FROM dtop GROUP BY run_date, next_sku),
ordered AS (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY n DESC, next_sku ASC) AS r FROM per_item),
per_day AS (SELECT run_date, sum(n) AS slots, count(*) AS distinct_items,
                   sum(CASE WHEN r <= 10 THEN n ELSE 0 END) AS top_slots
            FROM ordered GROUP BY run_date),
listed AS (SELECT run_date, count(DISTINCT customer_id) AS listed FROM dtop GROUP BY run_date)
SELECT d.run_date, l.listed, CAST(d.slots AS BIGINT) AS slots, d.distinct_items,
       CAST(d.distinct_items AS DOUBLE) / CAST(d.slots AS DOUBLE) AS distinct_share,
       CAST(d.top_slots AS DOUBLE) / CAST(d.slots AS DOUBLE) AS top_items_share
FROM per_day d JOIN listed l USING (run_date)
