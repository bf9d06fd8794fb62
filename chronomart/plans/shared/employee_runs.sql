-- The runs of the employee source, numbered from 1, each with the time of the next.
SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS run, lead(run_ts) OVER (ORDER BY run_ts) AS next_ts
FROM (SELECT DISTINCT run_ts FROM employee_extracts)
