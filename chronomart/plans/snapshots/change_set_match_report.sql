SELECT change_type, p.supplier_key, p.supplier_id, p.valid_to, copies, h.valid_to AS stored_valid_to,
    CASE
        WHEN change_type = 'insert' THEN if(h.change_hash IS NULL, 'due', 'applied')
        WHEN change_type NOT IN ('update', 'delete') THEN 'invalid'
        WHEN h.change_hash IS NULL THEN 'orphan'
        WHEN h.valid_to IS NULL THEN 'due'
        WHEN h.valid_to = p.valid_to THEN 'applied'
        ELSE 'conflict'
    END AS outcome
FROM (SELECT *, count(*) AS copies FROM supplier_pending GROUP BY ALL) p
LEFT JOIN supplier_history h USING (supplier_key, supplier_id, version_id, valid_from)
