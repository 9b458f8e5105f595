SELECT
    strftime(fetched_at, '%Y') AS year,
    strftime(fetched_at, '%m') AS month,
    strftime(fetched_at, '%d') AS day,
    * EXCLUDE (fetched_at, landed_at),
    17 AS field_count
FROM listing_sightings
