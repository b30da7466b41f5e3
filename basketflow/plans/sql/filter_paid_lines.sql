SELECT * FROM order_lines WHERE amount > 0
