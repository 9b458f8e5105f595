SELECT
    field_name,
    json_type,
    count(*) AS line_count,
    min(folder_date) AS first_date,
    max(folder_date) AS last_date,
    is_declared
FROM {{line_fields}}
GROUP BY ALL
