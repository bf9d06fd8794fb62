SELECT employee_key, employee_id FROM employee_actions WHERE change_type = 'insert'
