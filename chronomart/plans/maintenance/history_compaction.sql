WITH versions AS (
    SELECT *, [employee_first_name, employee_last_name] AS names,
        if(employee_id IS NULL OR valid_to <= valid_from, employee_key, NULL) AS alone
    FROM employee_history
), marked AS (
    SELECT *, lag(valid_to) OVER in_order IS DISTINCT FROM valid_from OR lag(names) OVER in_order IS DISTINCT FROM names AS is_first
    FROM versions WINDOW in_order AS (PARTITION BY employee_id, alone ORDER BY valid_from, employee_key)
), chained AS (
    SELECT *, sum(is_first::INT) OVER (PARTITION BY employee_id, alone ORDER BY valid_from, employee_key) AS chain FROM marked
)
SELECT employee_key, employee_id, arg_min(employee_key, valid_from) OVER whole AS kept_key,
    min(valid_from) OVER whole AS valid_from, arg_max_null(valid_to, valid_from) OVER whole AS valid_to
FROM chained
WINDOW whole AS (PARTITION BY employee_id, alone, chain)
