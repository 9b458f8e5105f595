-- The distinct attempts, with the array's elements where an attempt succeeded.
SELECT
    *,
    CASE WHEN status_code BETWEEN 200 AND 299 AND json_type(document) = 'ARRAY'
        THEN json_extract(document, '$[*]') END AS elements,
    coalesce(status_code BETWEEN 400 AND 499 AND status_code <> 429, false) AS is_refused
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_attempts)
