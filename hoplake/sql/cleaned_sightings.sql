-- The distinct sightings after the silver rules, invalid ones included.
WITH once AS {{distinct_sightings}}
SELECT * FROM {{cleaned(once)}}
