-- Lines with their 16 record fields, which are null unless the line is a JSON object.
SELECT
    * EXCLUDE (object),
    object ->> 'id' AS id,
    object ->> 'name' AS name,
    object ->> 'brewery_type' AS brewery_type,
    object ->> 'address_1' AS address_1,
    object ->> 'address_2' AS address_2,
    object ->> 'address_3' AS address_3,
    object ->> 'city' AS city,
    object ->> 'state_province' AS state_province,
    object ->> 'postal_code' AS postal_code,
    object ->> 'country' AS country,
    try_cast((object -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
    try_cast((object -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
    object ->> 'phone' AS phone,
    object ->> 'website_url' AS website_url,
    object ->> 'state' AS state,
    object ->> 'street' AS street
FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS object FROM $input)
