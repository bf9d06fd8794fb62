SELECT row_number() OVER (ORDER BY min(run), employee_id) AS employee_key, employee_id, department, job_grade,
    arg_min_null(employee_last_name, run) AS employee_last_name, arg_min_null(manager_id, run) AS manager_id,
    min(run_ts) AS valid_from, arg_max_null(next_ts, run) AS valid_to, if(valid_to IS NULL, 'Y', 'N') AS current_flag
FROM (
    SELECT *, run - row_number() OVER (PARTITION BY employee_id, department, job_grade ORDER BY run) AS stretch
    FROM employee_rows
)
GROUP BY employee_id, department, job_grade, stretch
