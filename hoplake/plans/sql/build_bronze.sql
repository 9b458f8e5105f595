SELECT
    strftime(requested_at, '%Y') AS year,
    strftime(requested_at, '%m') AS month,
    strftime(requested_at, '%d') AS day,
    record_json ->> 'id' AS id,
    record_json AS line_text
FROM {{fetched_records}}
