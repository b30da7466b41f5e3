SELECT site_id, item_id, min(recommends) AS recommends FROM item_lists WHERE status = 1 GROUP BY site_id, item_id
