SELECT * FROM shop_orders WHERE status IS NOT NULL AND status NOT IN (0, 10)
