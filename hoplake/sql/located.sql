-- The listings that can be put on a map.
SELECT * FROM silver_snapshot
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
