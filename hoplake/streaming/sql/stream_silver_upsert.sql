WITH newer AS (
    SELECT * EXCLUDE (sighting_id, fetched_at, landed_at, is_valid), sighting_id
    FROM {{cleaned_sightings}}
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, sighting_id DESC) = 1
)
SELECT * FROM newer
UNION ALL BY NAME
SELECT * FROM silver_snapshot ANTI JOIN newer USING (id)
