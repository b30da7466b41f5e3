-- every list, then only those that differ from the customer's list before
WITH dranged AS (SELECT h.*, h.updated_at AS run_date, 300 AS thr FROM candidate_history h WHERE updated_at IS NOT NULL),
{daily_rank},
changes AS (SELECT * FROM (SELECT customer_id, run_date, recommends,
                                  lag(recommends) OVER (PARTITION BY customer_id ORDER BY run_date) AS earlier FROM dlists)
            WHERE earlier IS NULL OR earlier <> recommends)
SELECT customer_id, run_date AS valid_from, lead(run_date) OVER (PARTITION BY customer_id ORDER BY run_date) AS valid_to, recommends
FROM changes
