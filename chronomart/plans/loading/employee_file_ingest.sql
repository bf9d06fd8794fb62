WITH parsed AS (
    SELECT line_id, if(json_valid(line_text), line_text, 'null')::JSON AS doc FROM employee_file_lines
), judged AS (
    SELECT line_id,
        CASE
            WHEN json_type(doc) <> 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_type(doc, 'employee_id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT')
                OR try_cast(doc ->> 'employee_id' AS BIGINT) IS NULL THEN 'bad_id'
            WHEN json_type(doc, 'employee_first_name') NOT IN ('VARCHAR', 'NULL')
                OR json_type(doc, 'employee_last_name') NOT IN ('VARCHAR', 'NULL') THEN 'bad_name'
        END AS fault,
        if(fault IS NULL, doc, NULL) AS sound
    FROM parsed
), typed AS (
    SELECT line_id, fault, (sound ->> 'employee_id')::BIGINT AS employee_id,
        sound ->> 'employee_first_name' AS employee_first_name, sound ->> 'employee_last_name' AS employee_last_name
    FROM judged
)
SELECT line_id, coalesce(fault, if(line_id < max(line_id) OVER (PARTITION BY employee_id), 'superseded', 'loaded')) AS status,
    employee_id, employee_first_name, employee_last_name
FROM typed
