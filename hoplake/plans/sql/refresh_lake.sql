WITH all_lines AS (
    SELECT folder_date, line_text FROM bronze_lines
    UNION ALL
    SELECT requested_at::DATE, record_json FROM {{fetched_records}}
)
SELECT country, state_province, city, brewery_type, count(*) AS total_breweries
FROM {{surviving_lines(all_lines)}}
WHERE is_valid
GROUP BY ALL
