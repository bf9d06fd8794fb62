SELECT supplier_id, change_hash, min(run_ts) AS first_seen, max(run_ts) AS last_seen
FROM supplier_extracts s JOIN fingerprints f ON f.id IS NOT DISTINCT FROM s.supplier_id
    AND f.first_name IS NOT DISTINCT FROM s.supplier_name
    AND f.last_name IS NULL
GROUP BY ALL
