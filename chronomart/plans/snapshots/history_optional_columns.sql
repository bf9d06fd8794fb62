SELECT employee_id, manager_id, min(run_ts) AS updated_at, min(run_ts) AS valid_from,
    arg_max_null(next_ts, run) AS valid_to, if(valid_to IS NULL, 'Y', 'N') AS is_latest
FROM (SELECT *, run - row_number() OVER (PARTITION BY employee_id, manager_id ORDER BY run) AS stretch FROM employee_rows)
GROUP BY employee_id, manager_id, stretch
