SELECT row_number() OVER (ORDER BY order_id) AS order_key, order_id FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
