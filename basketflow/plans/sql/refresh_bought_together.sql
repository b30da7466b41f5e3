WITH items AS (SELECT DISTINCT order_id, sku FROM ({purchases})),
pairs AS (SELECT a.sku, b.sku AS other_sku, count(*) AS orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku <> b.sku GROUP BY 1, 2),
lists AS (SELECT sku AS item_id, string_agg(CAST(other_sku AS VARCHAR), ',' ORDER BY rank) AS new_list
          FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY orders DESC, other_sku) AS rank FROM pairs)
          WHERE rank <= 20 GROUP BY sku)
SELECT t.site_id, t.item_id, coalesce(l.new_list, t.recommends) AS recommends, t.status
FROM item_lists t LEFT JOIN lists l ON t.item_id = l.item_id
UNION ALL
SELECT 1, item_id, new_list, 1 FROM lists WHERE item_id NOT IN (SELECT item_id FROM item_lists WHERE item_id IS NOT NULL)
