WITH pairs AS (SELECT sku, next_sku, count(*) AS n FROM item_model GROUP BY sku, next_sku)
SELECT m.sku, m.support, m.not_last_count, m.next_sku, m.next_name, m.frequency, m.score,
       CASE WHEN p.n > 1 THEN 'duplicate_pair'
            WHEN coalesce(m.support < 0, false) OR coalesce(m.not_last_count < 0, false)
              OR coalesce(m.frequency < 0, false) OR coalesce(m.frequency > m.not_last_count, false)
              OR coalesce(m.not_last_count > m.support, false) THEN 'bad_count'
            WHEN NOT EXISTS (SELECT 1 FROM products pr WHERE pr.sku = m.next_sku) THEN 'unknown_next' END AS problem
FROM item_model m LEFT JOIN pairs p ON p.sku = m.sku AND p.next_sku = m.next_sku
