SELECT * REPLACE (NULL::TIMESTAMP AS valid_to, 'Y' AS current_flag)
FROM supplier_versions
WHERE valid_from = (SELECT min(run_ts) FROM supplier_extracts)
