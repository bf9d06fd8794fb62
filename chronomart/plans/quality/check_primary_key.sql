SELECT order_id, line_number, if(order_id IS NULL OR line_number IS NULL, 'null', 'repeated') AS violation,
    count(*) AS row_count, count(DISTINCT line_id) AS distinct_lines
FROM order_lines
GROUP BY order_id, line_number
HAVING violation = 'null' OR row_count > 1
