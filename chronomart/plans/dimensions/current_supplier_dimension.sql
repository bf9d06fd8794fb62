SELECT * EXCLUDE (change_hash, version_id) REPLACE ('9999-12-31 23:59:59.999000' AS valid_to)
FROM supplier_history h
WHERE h.valid_to IS NULL
UNION ALL
SELECT 0, 0, 'N/A', TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-01', '9999-12-31 23:59:59.999000', 'Y'
