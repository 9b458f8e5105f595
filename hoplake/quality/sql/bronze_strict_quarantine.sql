WITH mistyped AS (
    SELECT line_id, string_agg(field_name, ',' ORDER BY field_name) AS bad_fields
    FROM {{line_fields}}
    WHERE is_declared
        AND json_type NOT IN ('null', if(field_name IN ('longitude', 'latitude'), 'number', 'string'))
    GROUP BY line_id
)
SELECT
    line_id,
    folder_date,
    line_text,
    CASE
        WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
        WHEN NOT json_valid(line_text) THEN 'malformed'
        WHEN json_type(line_text) <> 'OBJECT' THEN 'not_object'
        WHEN bad_fields IS NOT NULL THEN 'wrong_type'
    END AS reason,
    bad_fields
FROM bronze_lines LEFT JOIN mistyped USING (line_id)
WHERE reason IS NOT NULL
