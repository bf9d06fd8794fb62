SELECT employee_id, ancestor_id, distance, min(run_ts) AS valid_from, arg_max_null(next_ts, run) AS valid_to
FROM (SELECT *, run - row_number() OVER (PARTITION BY employee_id, ancestor_id, distance ORDER BY run) AS stretch FROM ancestry)
GROUP BY employee_id, ancestor_id, distance, stretch
