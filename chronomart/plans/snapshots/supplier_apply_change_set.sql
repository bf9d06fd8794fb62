SELECT * FROM closed_by_pending UNION ALL SELECT * FROM added_by_pending
