SELECT upper(replace(raw, 'ß', 'SS')) AS supplier_name, count(raw) AS spellings
FROM (SELECT DISTINCT supplier_name AS raw FROM supplier_extracts)
GROUP BY ALL
