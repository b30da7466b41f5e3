-- stamped with the catch-up run of the order feed
WITH run AS (SELECT CAST(max(CAST(created_at AS DATE)) + 1 AS TIMESTAMP) + INTERVAL 2 HOUR AS as_of FROM shop_orders),
rows AS (SELECT *, row_number() OVER () AS n FROM serving),
items AS (SELECT n, position, TRY_CAST(trim(element, ' ') AS BIGINT) AS sku
          FROM (SELECT n, unnest(parts) AS element, unnest(range(1, len(parts) + 1)) AS position
                FROM (SELECT n, string_split(recommends, ',') AS parts FROM rows WHERE recommends IS NOT NULL))
          WHERE regexp_full_match(trim(element, ' '), '[0-9]+')),
kept AS (SELECT n, string_agg(CAST(sku AS VARCHAR), ',' ORDER BY position) AS repaired
         FROM items WHERE sku > 0 AND sku IN (SELECT sku FROM products) GROUP BY n),
popular AS (SELECT string_agg(CAST(sku AS VARCHAR), ',' ORDER BY buyers DESC, sku) AS recommends
            FROM (SELECT sku, count(DISTINCT customer_id) AS buyers FROM ({purchases}) GROUP BY sku
                  ORDER BY buyers DESC, sku LIMIT 30)),
repaired AS (SELECT r.*, coalesce(k.repaired, (SELECT recommends FROM popular), r.recommends) AS new_list
             FROM rows r LEFT JOIN kept k ON r.n = k.n)
SELECT site_id, user_id, new_list AS recommends, status,
       CASE WHEN new_list IS NOT DISTINCT FROM recommends THEN update_date ELSE (SELECT as_of FROM run) END AS update_date
FROM repaired
