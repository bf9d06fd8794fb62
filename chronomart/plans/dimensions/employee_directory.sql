SELECT * EXCLUDE (row_id, run_ts, run, next_ts) FROM employee_rows WHERE next_ts IS NULL
UNION ALL
SELECT 0, 'N/A', 'N/A', 'N/A', 0, 0, NULL, NULL
