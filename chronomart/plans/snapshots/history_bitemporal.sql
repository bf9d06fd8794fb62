-- Replays what was known at every arrival of a supplier's changes, and joins up the instants that agree.
WITH changes AS (SELECT DISTINCT * FROM supplier_changes WHERE supplier_id IS NOT NULL),
instants AS (
    SELECT supplier_id, instant, lead(instant) OVER (PARTITION BY supplier_id ORDER BY instant) AS next_instant
    FROM (SELECT DISTINCT supplier_id, received_at AS instant FROM changes)
), counting AS (
    SELECT * FROM instants JOIN changes USING (supplier_id)
    WHERE received_at <= instant
    QUALIFY change_id = max(change_id) OVER (PARTITION BY supplier_id, instant, changed_at)
), ended AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY supplier_id, instant ORDER BY changed_at) AS valid_to FROM counting
)
SELECT supplier_id, change_id, supplier_name, credit_limit, buyer_id, changed_at AS valid_from, valid_to,
    min(instant) AS known_from, arg_max_null(next_instant, instant) AS known_to
FROM ended
WHERE op <> 'delete'
GROUP BY ALL
