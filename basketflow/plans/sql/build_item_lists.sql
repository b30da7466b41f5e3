WITH top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY frequency DESC NULLS FIRST, next_sku ASC) AS rn
                            FROM item_model) WHERE rn <= 20)
SELECT CAST(1 AS INTEGER) AS site_id, sku AS item_id,
       string_agg(CAST(next_sku AS VARCHAR), ',' ORDER BY rn) AS recommends,
       CAST(CASE WHEN sku % 10 = 0 THEN 0 ELSE 1 END AS INTEGER) AS status
FROM top WHERE next_sku IS NOT NULL GROUP BY sku
