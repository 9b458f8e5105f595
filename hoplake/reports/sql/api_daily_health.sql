SELECT
    requested_at::DATE AS request_date,
    count(*) AS attempts,
    count(*) FILTER (status_code BETWEEN 200 AND 299) AS answered,
    count(*) FILTER (status_code = 429) AS rate_limited,
    count(*) FILTER (status_code BETWEEN 400 AND 499 AND status_code <> 429) AS refused,
    count(*) FILTER (status_code >= 500) AS server_errors,
    count(*) FILTER (status_code IS NULL) AS no_answer,
    (attempts - answered) / attempts AS failure_share,
    list(elapsed_ms ORDER BY elapsed_ms)[(50 * attempts + 99) // 100] AS p50_ms,
    list(elapsed_ms ORDER BY elapsed_ms)[(95 * attempts + 99) // 100] AS p95_ms
FROM (SELECT DISTINCT * FROM api_attempts)
GROUP BY request_date
