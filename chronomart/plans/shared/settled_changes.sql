-- The one change that counts per supplier and commit time.
SELECT * FROM supplier_changes
WHERE supplier_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY supplier_id, changed_at ORDER BY change_id DESC) = 1
