SELECT request_id, attempt_no, element_no, record_json ->> 'id' AS id, record_json ->> 'name' AS name, record_json
FROM {{fetched_records}}
