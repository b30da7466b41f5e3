WITH {latest_batch}
SELECT customer_id, string_agg(CAST(next_sku AS VARCHAR), ',' ORDER BY rank) AS recommends,
       CAST(count(*) AS INTEGER) AS n_items
FROM ranked GROUP BY customer_id
