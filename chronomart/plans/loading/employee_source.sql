SELECT * FROM employee_extracts
