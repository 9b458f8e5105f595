SELECT * EXCLUDE (line_id, folder_date, landed_at, line_text, is_valid)
FROM {{surviving_lines(bronze_lines)}}
WHERE is_valid
