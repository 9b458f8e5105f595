SELECT * EXCLUDE (sighting_id, fetched_at, landed_at, is_valid)
FROM {{cleaned_sightings}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, sighting_id DESC) = 1 AND is_valid
