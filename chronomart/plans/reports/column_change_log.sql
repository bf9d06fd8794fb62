WITH cells AS (
    FROM (SELECT run, run_ts, employee_id, COLUMNS(* EXCLUDE (run, run_ts, employee_id))::TEXT FROM employee_rows)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (employee_first_name, employee_last_name, department, job_grade, manager_id, hired_on)
    )
)
SELECT n.run_ts, n.employee_id, n.column_name, o.value AS old_value, n.value AS new_value
FROM cells n JOIN cells o ON o.run = n.run - 1 AND o.employee_id = n.employee_id AND o.column_name = n.column_name
WHERE o.value IS DISTINCT FROM n.value
