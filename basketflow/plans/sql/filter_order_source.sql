SELECT * FROM shop_orders WHERE source IN (1, 2, 13, 14, 15, 20, 21)
