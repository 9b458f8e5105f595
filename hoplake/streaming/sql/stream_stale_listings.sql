WITH sighted AS (SELECT id, max(fetched_at) AS last_seen_at FROM listing_sightings WHERE id <> '' GROUP BY id)
SELECT id, last_seen_at, silver_snapshot.id IS NOT NULL AS in_silver
FROM sighted FULL JOIN silver_snapshot USING (id)
WHERE last_seen_at IS NULL OR last_seen_at < (SELECT max(fetched_at) FROM listing_sightings) - INTERVAL 336 HOUR
