WITH without_blanks AS (
    SELECT
        CASE WHEN trim(COLUMNS(*)::VARCHAR, ' ') <> '' THEN COLUMNS(*) END
    FROM listing_sightings
)
SELECT * EXCLUDE (sighting_id, fetched_at, landed_at, is_valid), sighting_id
FROM {{cleaned(without_blanks)}}
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, sighting_id DESC) = 1
