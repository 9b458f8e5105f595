SELECT * EXCLUDE (line_id, landed_at, line_text)
FROM {{parsed(bronze_lines)}}
WHERE NOT regexp_full_match(line_text, '[ \t]*')
