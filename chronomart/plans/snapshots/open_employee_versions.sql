SELECT * FROM employee_history WHERE valid_to IS NULL
