-- The top-level fields of each bronze line that is a JSON object, with the type of their last value.
SELECT
    line_id,
    folder_date,
    field.key AS field_name,
    CASE arg_max(field.type, field.id)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(arg_max(field.type, field.id))
    END AS json_type,
    field.key IN (
        'id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city', 'state_province',
        'postal_code', 'country', 'longitude', 'latitude', 'phone', 'website_url', 'state', 'street'
    ) AS is_declared
FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS document FROM bronze_lines),
    json_each(document) AS field
WHERE json_type(document) = 'OBJECT'
GROUP BY line_id, folder_date, field.key
