SELECT
    date_trunc('week', fetched_at)::DATE AS week_start,
    country,
    from_type,
    brewery_type AS to_type,
    count(*) AS transitions,
    count(DISTINCT id) AS listings
FROM (
    SELECT *, lag(brewery_type) OVER (PARTITION BY id ORDER BY fetched_at, sighting_id) AS from_type
    FROM {{cleaned_sightings}}
    WHERE is_valid AND brewery_type IS NOT NULL
)
WHERE from_type <> brewery_type
GROUP BY ALL
