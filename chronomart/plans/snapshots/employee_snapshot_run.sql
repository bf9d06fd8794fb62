SELECT h.* EXCLUDE (version_id)
    REPLACE (coalesce(a.valid_to, h.valid_to) AS valid_to, coalesce(a.current_flag, h.current_flag) AS current_flag)
FROM employee_history h LEFT JOIN employee_actions a ON a.employee_key = h.employee_key
UNION ALL
SELECT * EXCLUDE (change_type) FROM employee_actions WHERE change_type = 'insert'
