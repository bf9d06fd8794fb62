SELECT * EXCLUDE (change_hash) FROM employee_actions
