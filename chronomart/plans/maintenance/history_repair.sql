WITH remaining AS (
    SELECT * FROM supplier_history WHERE supplier_id IS NOT NULL
    QUALIFY supplier_key = max(supplier_key) OVER (PARTITION BY supplier_id, valid_from)
), corrected AS (
    SELECT *,
        least(if(valid_to > valid_from, valid_to, NULL), lead(valid_from) OVER (PARTITION BY supplier_id ORDER BY valid_from))
            AS new_end,
        if(new_end IS NULL, 'Y', 'N') AS new_flag
    FROM remaining
)
SELECT supplier_key, supplier_id, supplier_name, valid_from, new_end AS valid_to, new_flag AS current_flag,
    c.valid_to IS DISTINCT FROM new_end OR c.current_flag IS DISTINCT FROM new_flag AS repaired
FROM corrected c
