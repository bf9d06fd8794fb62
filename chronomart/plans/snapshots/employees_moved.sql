SELECT n.run_ts, n.employee_id
FROM employee_rows n JOIN employee_rows o ON o.employee_id = n.employee_id AND o.run = n.run - 1
WHERE n.department IS DISTINCT FROM o.department OR n.job_grade IS DISTINCT FROM o.job_grade
