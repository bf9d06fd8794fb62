SELECT row_number() OVER (ORDER BY file_name, line_id) AS position, file_name, line_id FROM employee_file_lines
