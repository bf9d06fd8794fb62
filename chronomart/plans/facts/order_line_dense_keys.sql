SELECT order_id, line_number, min(year(loaded_at))::INT AS load_year,
    row_number() OVER (ORDER BY load_year, order_id, line_number) AS line_key
FROM order_lines
WHERE order_id IS NOT NULL AND line_number IS NOT NULL
GROUP BY order_id, line_number
