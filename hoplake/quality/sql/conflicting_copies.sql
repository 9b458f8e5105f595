WITH records AS (
    SELECT DISTINCT COLUMNS(* EXCLUDE (sighting_id, fetched_at, landed_at))::VARCHAR
    FROM listing_sightings
    WHERE id <> ''
),
varying AS (
    SELECT records.id, field.key AS field_name, min(field.id) AS place, count(*) AS variants
    FROM records, json_each(to_json(records)) AS field
    GROUP BY ALL
    HAVING count(DISTINCT coalesce(field.value::VARCHAR, 'null')) > 1
)
SELECT id, sightings, variants, string_agg(field_name, ',' ORDER BY place) AS differing_fields
FROM varying
JOIN (SELECT id, count(DISTINCT sighting_id) AS sightings FROM listing_sightings GROUP BY id) USING (id)
GROUP BY ALL
