SELECT entity, run_ts, id AS business_id, count(*) AS row_count, count(DISTINCT row_id) AS distinct_rows,
    count(DISTINCT names) AS name_variants
FROM extract_ids
WHERE id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
