WITH marked AS (
    SELECT
        *,
        requested_at > lag(requested_at) OVER (PARTITION BY run_id ORDER BY requested_at) + INTERVAL 2 MINUTE AS starts
    FROM (SELECT DISTINCT * FROM api_attempts WHERE status_code IS NULL OR status_code = 429 OR status_code >= 500)
)
SELECT
    run_id,
    min(requested_at) AS first_at,
    max(requested_at) AS last_at,
    count(*) AS failures,
    count(DISTINCT request_id) AS requests,
    count(*) FILTER (status_code = 429) AS rate_limited
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY run_id ORDER BY requested_at) AS burst FROM marked)
GROUP BY run_id, burst
HAVING failures >= 3
