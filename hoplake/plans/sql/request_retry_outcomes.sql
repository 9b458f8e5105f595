WITH tries AS (
    SELECT
        *,
        try_no = max(try_no) OVER (PARTITION BY request_id) AS is_last,
        CASE
            WHEN status_code = 429 AND regexp_full_match(retry_after, '[0-9]{1,9}') THEN retry_after::BIGINT
            WHEN status_code = 429 THEN 60
            ELSE 1 << (try_no - 1)
        END AS wait
    FROM {{used_attempts}}
)
SELECT
    request_id,
    CASE
        WHEN bool_or(elements IS NOT NULL) THEN 'ok'
        WHEN bool_or(is_refused) THEN 'refused'
        WHEN count(*) = 5 THEN 'exhausted'
        ELSE 'unfinished'
    END AS outcome,
    count(*)::INTEGER AS attempts,
    max(status_code) FILTER (is_last) AS last_status,
    coalesce(max(len(elements)), 0) AS records,
    coalesce(sum(wait) FILTER (NOT is_last), 0)::BIGINT AS wait_seconds
FROM tries
GROUP BY request_id
