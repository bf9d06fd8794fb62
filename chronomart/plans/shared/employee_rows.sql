-- The one row that counts per run and employee.
SELECT * FROM employee_extracts JOIN employee_runs USING (run_ts)
WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_ts, employee_id ORDER BY row_id DESC) = 1
