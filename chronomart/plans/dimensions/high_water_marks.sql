SELECT entity, max(coalesce(valid_to - INTERVAL 1 MILLISECOND, valid_from)) AS mark
FROM (SELECT unnest(['employee', 'supplier']) AS entity) LEFT JOIN stored_versions USING (entity)
GROUP BY entity
