WITH runs AS (
    SELECT
        run_id,
        coalesce(nullif(num_requests, ''), '1') AS requests,
        coalesce(nullif(start_year, ''), '2023') AS first_year,
        coalesce(nullif(end_year, ''), '2025') AS last_year,
        coalesce(source_kind, '') IN ('', 'local', 's3')
            AND coalesce(target_kind, '') IN ('', 'local', 's3') AS has_known_stores
    FROM ingest_runs
),
owners AS (SELECT request_id, arg_min(run_id, attempt_no) AS run_id FROM api_attempts GROUP BY request_id)
SELECT
    run_id,
    CASE WHEN regexp_full_match(requests, '[0-9]{1,9}') THEN requests::INTEGER END AS planned_requests,
    regexp_full_match(requests, '[0-9]{1,9}') AND has_known_stores AND first_year <= last_year
        AND regexp_full_match(first_year, '[0-9]{4}') AND regexp_full_match(last_year, '[0-9]{4}') AS params_valid,
    count(outcome) AS requests_made,
    count(*) FILTER (outcome <> 'ok') AS requests_skipped,
    coalesce(sum(records), 0)::BIGINT AS records
FROM runs LEFT JOIN owners USING (run_id) LEFT JOIN {{request_retry_outcomes}} USING (request_id)
GROUP BY ALL
