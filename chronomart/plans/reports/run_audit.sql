WITH starts AS (SELECT DISTINCT entity, id, valid_from AS run_ts, true AS starts FROM stored_versions),
ends AS (SELECT DISTINCT entity, id, valid_to AS run_ts, true AS ends FROM stored_versions WHERE valid_to IS NOT NULL)
SELECT entity, run_ts, count(*) FILTER (e.ends IS NULL) AS added, count(*) FILTER (s.starts AND e.ends) AS changed,
    count(*) FILTER (s.starts IS NULL) AS deleted
FROM starts s FULL JOIN ends e USING (entity, id, run_ts)
WHERE id IS NOT NULL
GROUP BY ALL
