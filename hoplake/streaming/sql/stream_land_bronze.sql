SELECT requested_at::DATE AS folder_date, count(*) AS line_count, count(DISTINCT element ->> 'id') AS distinct_ids
FROM (SELECT requested_at, unnest(elements) AS element FROM {{judged_attempts}})
GROUP BY folder_date
