SELECT p.*, h.change_hash IS NOT NULL AS matched, h.valid_to AS stored_valid_to
FROM supplier_pending p LEFT JOIN supplier_history h USING (supplier_key, supplier_id, version_id, valid_from)
