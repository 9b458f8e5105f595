-- One file per day holds as long as no day reaches the target file size.
SELECT
    folder_date,
    count(*) AS line_count,
    count(DISTINCT line_text) AS distinct_lines,
    sum(strlen(line_text))::BIGINT AS text_bytes,
    1 AS file_count
FROM bronze_lines
GROUP BY folder_date
