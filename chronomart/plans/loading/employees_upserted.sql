SELECT row_id, run_ts, employee_id, employee_first_name, employee_last_name
FROM employee_rows
QUALIFY run = max(run) OVER (PARTITION BY employee_id)
