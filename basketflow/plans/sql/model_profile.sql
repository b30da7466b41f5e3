WITH r AS (SELECT sku, frequency,
                  row_number() OVER (PARTITION BY sku ORDER BY frequency DESC NULLS FIRST, next_sku ASC) AS rn
           FROM item_model),
stats AS (SELECT sku, CAST(count(*) AS BIGINT) AS successors, max(support) AS support,
                 max(frequency) AS max_frequency,
                 CAST(sum(CASE WHEN frequency IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_frequencies
          FROM item_model GROUP BY sku),
f20 AS (SELECT sku, frequency AS f FROM r WHERE rn = 20),
f21 AS (SELECT sku, frequency AS f FROM r WHERE rn = 21)
SELECT s.sku, s.successors, s.support, s.max_frequency, s.null_frequencies,
       coalesce(s.successors > 20 AND a.f IS NOT NULL AND b.f IS NOT NULL AND a.f = b.f, false) AS tie_at_cut
FROM stats s LEFT JOIN f20 a ON a.sku = s.sku LEFT JOIN f21 b ON b.sku = s.sku
