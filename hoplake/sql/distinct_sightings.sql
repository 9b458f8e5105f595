-- The sightings without repeated deliveries.
SELECT DISTINCT * FROM listing_sightings
