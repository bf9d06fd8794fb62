WITH judged AS (
    SELECT entity, key AS surrogate_key,
        id IS NULL AS null_id,
        valid_until <= valid_from AS bad_interval,
        current_flag IS DISTINCT FROM if(valid_to IS NULL, 'Y', 'N') AS wrong_flag,
        id IS NOT NULL AND valid_to IS NULL AND count(*) OVER (PARTITION BY entity, id, valid_to) > 1 AS several_open,
        EXISTS (
            FROM stored_versions o WHERE o.entity = v.entity AND o.id = v.id AND o.key <> v.key
                AND greatest(o.valid_from, v.valid_from) < least(o.valid_until, v.valid_until)
        ) AS overlap,
        count(*) OVER (PARTITION BY entity, version_id) > 1 AS repeated_version_id
    FROM stored_versions v
)
SELECT entity, surrogate_key, rule
FROM judged UNPIVOT (broken FOR rule IN (null_id, bad_interval, wrong_flag, several_open, overlap, repeated_version_id))
WHERE broken
