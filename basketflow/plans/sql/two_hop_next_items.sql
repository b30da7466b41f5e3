WITH top AS (SELECT sku, next_sku, score FROM (
               SELECT *, row_number() OVER (PARTITION BY sku ORDER BY frequency DESC NULLS FIRST, next_sku ASC) AS rn
               FROM item_model) WHERE rn <= 20 AND score IS NOT NULL AND next_sku IS NOT NULL),
paths AS (SELECT x.sku AS a, y.next_sku AS c, max(x.score * y.score) AS path_score
          FROM top x JOIN top y ON x.next_sku = y.sku
          WHERE y.next_sku <> x.sku
            AND NOT EXISTS (SELECT 1 FROM top d WHERE d.sku = x.sku AND d.next_sku = y.next_sku)
          GROUP BY x.sku, y.next_sku)
SELECT a AS sku, CAST(rank AS INTEGER) AS rank, c AS next_sku, path_score FROM (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY path_score DESC, c ASC) AS rank FROM paths)
WHERE rank <= 20
