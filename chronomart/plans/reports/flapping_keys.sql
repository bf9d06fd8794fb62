WITH marked AS (
    SELECT *, change_hash = lag(change_hash, 2) OVER in_order AND change_hash <> lag(change_hash) OVER in_order AS is_revert
    FROM stored_versions WHERE id IS NOT NULL
    WINDOW in_order AS (PARTITION BY entity, id ORDER BY valid_from, key)
), counted AS (SELECT entity, id, count(*) AS versions, count(*) FILTER (is_revert) AS reverts FROM marked GROUP BY ALL)
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY reverts DESC, versions DESC, id)::INT AS position,
    id AS business_id, versions, reverts
FROM counted
WHERE reverts > 0
QUALIFY position <= 100
