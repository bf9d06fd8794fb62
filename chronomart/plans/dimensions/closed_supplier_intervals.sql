SELECT supplier_key, valid_from, valid_to, valid_to - INTERVAL 1 MILLISECOND AS last_instant
FROM supplier_history
WHERE valid_to IS NOT NULL
