WITH listings AS (
    SELECT first(country ORDER BY fetched_at DESC, sighting_id DESC) AS raw_country, count(*) AS sightings
    FROM {{distinct_sightings}}
    WHERE id <> ''
    GROUP BY id
)
SELECT
    nullif({{title_case(raw_country)}}, '') AS country,
    count(*) AS seen_ids,
    count(*) FILTER (sightings = 1) AS seen_once,
    count(*) FILTER (sightings = 2) AS seen_twice,
    seen_ids + seen_once * (seen_once - 1) / (2 * (seen_twice + 1)) AS estimated_ids,
    seen_ids / estimated_ids AS coverage
FROM listings
GROUP BY 1
