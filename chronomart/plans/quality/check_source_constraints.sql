WITH employees AS (
    SELECT run_ts, count(*) AS rows_tested,
        count(DISTINCT employee_id) FILTER (same_id > 1) + bool_or(employee_id IS NULL)::INT AS employee_pk,
        count(*) - count(employee_last_name) AS employee_last_name_nn,
        count(manager_id) FILTER (NOT has_parent) AS employee_manager_fk
    FROM (
        SELECT *, count(*) OVER (PARTITION BY run_ts, employee_id) AS same_id,
            EXISTS (FROM employee_extracts p WHERE p.run_ts = e.run_ts AND p.employee_id = e.manager_id) AS has_parent
        FROM employee_extracts e
    ) GROUP BY run_ts
), suppliers AS (
    SELECT run_ts, count(*) AS rows_tested,
        count(DISTINCT supplier_id) FILTER (same_id > 1) + bool_or(supplier_id IS NULL)::INT AS supplier_pk,
        count(DISTINCT tax_code) FILTER (same_code > 1) AS supplier_tax_code_uk,
        count(*) - count(supplier_name) AS supplier_name_nn,
        count(buyer_id) FILTER (NOT has_parent) AS supplier_buyer_fk
    FROM (
        SELECT *, count(*) OVER (PARTITION BY run_ts, supplier_id) AS same_id,
            count(*) OVER (PARTITION BY run_ts, tax_code) AS same_code,
            EXISTS (FROM employee_extracts p WHERE p.run_ts = s.run_ts AND p.employee_id = s.buyer_id) AS has_parent
        FROM supplier_extracts s
    ) GROUP BY run_ts
)
SELECT rule, run_ts, rows_tested, violations, violations = 0 AS passed
FROM (FROM employees UNION ALL BY NAME FROM suppliers)
UNPIVOT (violations FOR rule IN (COLUMNS('^(employee|supplier)_')))
