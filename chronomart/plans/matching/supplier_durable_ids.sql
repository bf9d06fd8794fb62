WITH RECURSIVE marks AS (
    SELECT DISTINCT supplier_id, kind, upper(replace(trim(raw, ' '), 'ß', 'SS')) AS mark
    FROM supplier_extracts UNPIVOT (raw FOR kind IN (tax_code, supplier_name))
    WHERE supplier_id IS NOT NULL AND mark NOT IN ('', 'N/A')
), ties AS (SELECT DISTINCT supplier_id AS one, min(supplier_id) OVER (PARTITION BY kind, mark) AS other FROM marks),
links AS (SELECT one, other FROM ties UNION SELECT other, one FROM ties),
reach AS (
    SELECT DISTINCT supplier_id, supplier_id AS reached_from FROM supplier_extracts WHERE supplier_id IS NOT NULL
    UNION
    SELECT other, reached_from FROM reach JOIN links ON one = supplier_id WHERE other > reached_from
)
SELECT supplier_id, min(reached_from) AS durable_id, count(*) OVER (PARTITION BY durable_id) AS group_size
FROM reach
GROUP BY supplier_id
