WITH marked AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY fetched_at, sighting_id) AS starts
    FROM (
        SELECT *, [name, brewery_type, city, state_province, country, cleaned_phone, website_url] AS tracked
        FROM {{cleaned_sightings}}
        WHERE is_valid
    )
),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY fetched_at, sighting_id))::INTEGER AS version_no
    FROM marked
)
SELECT
    id, version_no, name, brewery_type, city, state_province, country, cleaned_phone, website_url,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY id, version_no, name, brewery_type, city, state_province, country, cleaned_phone, website_url
