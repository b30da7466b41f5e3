SELECT sku, support, not_last_count, next_sku, next_name, frequency, score, CAST(rn AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY frequency DESC NULLS FIRST, next_sku ASC) AS rn
      FROM item_model)
WHERE rn <= 20
