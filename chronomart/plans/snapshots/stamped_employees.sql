SELECT * EXCLUDE (employee_key) REPLACE (NULL::TIMESTAMP AS valid_to, 'Y' AS current_flag)
FROM employee_versions
WHERE valid_from = (SELECT min(run_ts) FROM employee_extracts)
