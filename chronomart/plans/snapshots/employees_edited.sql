WITH states AS (
    SELECT *, (employee_first_name, employee_last_name, department, job_grade, manager_id, hired_on, modified_at) AS state
    FROM employee_rows
)
SELECT n.run_ts, n.employee_id
FROM states n JOIN states o ON o.employee_id = n.employee_id AND o.run = n.run - 1
WHERE n.state IS DISTINCT FROM o.state
