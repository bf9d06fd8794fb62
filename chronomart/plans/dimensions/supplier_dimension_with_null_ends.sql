SELECT * EXCLUDE (change_hash, version_id) REPLACE (valid_to - INTERVAL 1 MILLISECOND AS valid_to) FROM supplier_history
UNION ALL
SELECT 0, 0, 'N/A', TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-01', NULL, 'Y'
