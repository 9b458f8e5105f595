SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS deliveries,
    count(DISTINCT sighting_id) AS sightings,
    count(DISTINCT sighting_id) FILTER (NOT is_valid) AS invalid,
    count(DISTINCT sighting_id) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late
FROM {{cleaned(listing_sightings)}}
GROUP BY hour_start
