-- arg_max passes over null values.
SELECT
    id,
    arg_max(name, recency) AS name,
    arg_max(brewery_type, recency) AS brewery_type,
    arg_max(address_1, recency) AS address_1,
    arg_max(city, recency) AS city,
    arg_max(state_province, recency) AS state_province,
    arg_max(postal_code, recency) AS postal_code,
    arg_max(country, recency) AS country,
    arg_max(cleaned_phone, recency) AS cleaned_phone,
    arg_max(website_url, recency) AS website_url,
    arg_max(longitude, recency) FILTER (has_geolocation) AS longitude,
    arg_max(latitude, recency) FILTER (has_geolocation) AS latitude,
    count(*) AS sightings
FROM (SELECT *, row_number() OVER (ORDER BY fetched_at, sighting_id) AS recency FROM {{cleaned_sightings}})
WHERE id IS NOT NULL
GROUP BY id
