WITH weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(fetched_at)), max(fetched_at), INTERVAL 7 DAY)) AS monday
    FROM listing_sightings
),
standing AS (
    SELECT *
    FROM weeks JOIN {{cleaned_sightings}} ON fetched_at < monday + INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY monday, id ORDER BY fetched_at DESC, sighting_id DESC) = 1
)
SELECT monday::DATE AS week_start, country, state_province, brewery_type, count(*) AS total_breweries
FROM standing
WHERE is_valid
GROUP BY ALL
