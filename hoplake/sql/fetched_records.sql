-- Every element of every successful request.
SELECT request_id, attempt_no, requested_at, element_no, coalesce(element::VARCHAR, 'null') AS record_json
FROM (
    SELECT *, unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INTEGER AS element_no
    FROM {{used_attempts}}
)
