-- Each employee's ancestors per run, found one step at a time.
WITH RECURSIVE walk AS (
    SELECT run, run_ts, next_ts, employee_id, employee_id AS ancestor_id, manager_id, [employee_id] AS seen
    FROM employee_rows
    UNION ALL
    SELECT w.run, w.run_ts, w.next_ts, w.employee_id, m.employee_id, m.manager_id, w.seen || [m.employee_id]
    FROM walk w JOIN employee_rows m ON m.run = w.run AND m.employee_id = w.manager_id
    WHERE NOT list_contains(w.seen, m.employee_id)
)
SELECT * EXCLUDE (seen), (len(seen) - 1)::INT AS distance FROM walk
