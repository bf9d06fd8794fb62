WITH states AS (
    SELECT * FROM (VALUES ('old', TIMESTAMP '2022-01-01'), ('new', TIMESTAMP '2023-01-01')) times(side, as_of)
    JOIN supplier_history ON valid_from <= as_of AND as_of < coalesce(valid_to, 'infinity')
    WHERE supplier_id IS NOT NULL
    QUALIFY supplier_key = max(supplier_key) OVER (PARTITION BY side, supplier_id)
)
SELECT supplier_id,
    CASE WHEN o.supplier_key IS NULL THEN 'added' WHEN n.supplier_key IS NULL THEN 'removed' ELSE 'renamed' END AS change,
    o.supplier_key AS old_key, o.supplier_name AS old_name, n.supplier_key AS new_key, n.supplier_name AS new_name
FROM (FROM states WHERE side = 'old') o FULL JOIN (FROM states WHERE side = 'new') n USING (supplier_id)
WHERE change <> 'renamed' OR old_name IS DISTINCT FROM new_name
