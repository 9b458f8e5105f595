WITH in_range AS (SELECT * FROM bronze_lines WHERE folder_date BETWEEN DATE '2024-12-28' AND DATE '2025-01-03')
SELECT * EXCLUDE (line_id, folder_date, landed_at, line_text, is_valid), folder_date
FROM {{surviving_lines(in_range)}}
WHERE is_valid
