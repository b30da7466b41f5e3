-- per daily list: whether the customer bought a listed item within 7 days of the run date
pl AS ({purchases}),
hit AS (SELECT DISTINCT t.thr, t.run_date, t.customer_id
        FROM dtop t JOIN pl p ON p.customer_id = t.customer_id AND p.sku = t.next_sku
         AND p.created_at >= CAST(t.run_date AS TIMESTAMP) AND p.created_at < CAST(t.run_date + 7 AS TIMESTAMP)),
per_list AS (SELECT l.thr, l.run_date, l.customer_id, h.customer_id IS NOT NULL AS is_hit
             FROM dlists l LEFT JOIN hit h ON h.thr = l.thr AND h.run_date = l.run_date AND h.customer_id = l.customer_id)
