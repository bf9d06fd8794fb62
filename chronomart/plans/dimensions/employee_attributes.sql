SELECT employee_key, employee_id, employee_first_name, employee_last_name FROM employee_history
