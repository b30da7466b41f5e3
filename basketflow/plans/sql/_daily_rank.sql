-- lists of each run date d (ranking over [d, d + 1)) from "dranged" rows carrying run_date and thr
dscored AS (
  SELECT *, CASE WHEN support <= thr THEN score * support / CAST(thr AS DOUBLE) ELSE score END AS weight
  FROM (SELECT *, max(updated_at) OVER (PARTITION BY thr, run_date, customer_id) AS newest
        FROM dranged WHERE customer_id IS NOT NULL AND next_sku IS NOT NULL)
  WHERE updated_at = newest),
dbest AS (
  SELECT * FROM (SELECT thr, run_date, customer_id, next_sku, weight,
                        row_number() OVER (PARTITION BY thr, run_date, customer_id, next_sku
                                           ORDER BY weight DESC NULLS FIRST, order_id ASC, sku ASC) AS rn
                 FROM dscored) WHERE rn = 1),
dtop AS (
  SELECT * FROM (SELECT thr, run_date, customer_id, next_sku, weight,
                        row_number() OVER (PARTITION BY thr, run_date, customer_id
                                           ORDER BY weight DESC NULLS FIRST, next_sku ASC) AS rank
                 FROM dbest) WHERE rank <= 30),
dlists AS (
  SELECT thr, run_date, customer_id, string_agg(CAST(next_sku AS VARCHAR), ',' ORDER BY rank) AS recommends
  FROM dtop GROUP BY thr, run_date, customer_id)
