WITH live AS (SELECT * FROM extract_ids QUALIFY run_ts = max(run_ts) OVER (PARTITION BY entity)),
entities AS (SELECT unnest(['employee', 'supplier']) AS entity),
id_counts AS (SELECT * FROM entities LEFT JOIN (SELECT entity, id, count(*) AS n FROM live GROUP BY ALL) USING (entity)),
key_counts AS (
    SELECT entity, key, count(*) AS n
    FROM (SELECT entity, key FROM stored_versions UNION ALL SELECT entity, 0 FROM entities) GROUP BY ALL
), outcomes(model, test, column_name, rows_tested, failures) AS (
    SELECT 'stg_' || entity, 'unique', entity || '_id', sum(n), count(id) FILTER (n > 1) FROM id_counts GROUP BY entity
    UNION ALL
    SELECT 'stg_' || entity, 'not_null', entity || '_id', sum(n), sum(n) FILTER (id IS NULL) FROM id_counts GROUP BY entity
    UNION ALL
    SELECT 'dim_' || entity, 'primary_key', entity || '_key', sum(n), count(*) FILTER (n > 1 OR key IS NULL)
    FROM key_counts GROUP BY entity
)
SELECT model, test, column_name, coalesce(rows_tested, 0)::BIGINT AS rows_tested,
    coalesce(failures, 0)::BIGINT AS failures, coalesce(failures, 0) = 0 AS passed
FROM outcomes
