-- The staged inserts that match no stored version.
SELECT DISTINCT * EXCLUDE (change_type)
FROM supplier_pending ANTI JOIN supplier_history USING (supplier_key, supplier_id, version_id, valid_from)
WHERE change_type = 'insert'
