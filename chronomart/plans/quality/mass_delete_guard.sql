WITH RECURSIVE runs AS (
    SELECT entity, run_ts, row_number() OVER (PARTITION BY entity ORDER BY run_ts) AS run, list_distinct(list(id)) AS ids
    FROM extract_ids GROUP BY entity, run_ts
), walk AS (
    SELECT entity, run_ts, run, NULL::TIMESTAMP AS baseline_ts, 0::BIGINT AS baseline_ids, 0::BIGINT AS missing_ids,
        len(ids) AS new_ids, true AS accepted
    FROM runs WHERE run = 1
    UNION ALL
    SELECT r.entity, r.run_ts, r.run, b.run_ts, len(b.ids), len(b.ids) - len(list_intersect(b.ids, r.ids)) AS missing,
        len(r.ids) - len(list_intersect(b.ids, r.ids)), missing * 5 <= len(b.ids)
    FROM walk w
    JOIN runs r ON r.entity = w.entity AND r.run = w.run + 1
    JOIN runs b ON b.entity = w.entity AND b.run_ts = if(w.accepted, w.run_ts, w.baseline_ts)
)
SELECT * EXCLUDE (run) FROM walk
