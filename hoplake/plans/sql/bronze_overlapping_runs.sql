SELECT folder_date, sum(at_start)::BIGINT AS lines_before, sum(at_end)::BIGINT AS lines_after
FROM (
    SELECT folder_date, 1 AS at_start, 1 AS at_end FROM bronze_lines
    UNION ALL
    SELECT requested_at::DATE, 0, 2 FROM {{fetched_records}}
)
GROUP BY folder_date
