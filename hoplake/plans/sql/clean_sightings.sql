SELECT * EXCLUDE (fetched_at, landed_at) FROM {{cleaned_sightings}}
