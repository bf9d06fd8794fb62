SELECT employee_key, current_flag, if(valid_to IS NULL, 'Y', 'N') AS true_flag FROM employee_history
