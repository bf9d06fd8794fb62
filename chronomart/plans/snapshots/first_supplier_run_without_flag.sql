SELECT supplier_key AS version_key, * EXCLUDE (supplier_key, current_flag) REPLACE (NULL::TIMESTAMP AS valid_to)
FROM supplier_versions
WHERE valid_from = (SELECT min(run_ts) FROM supplier_extracts)
