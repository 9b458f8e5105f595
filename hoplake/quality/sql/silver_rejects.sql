SELECT
    sighting_id,
    id,
    concat_ws(
        ',',
        if(id <> '', NULL, 'id'),
        if(name <> '', NULL, 'name'),
        if(trim(country, ' ') <> '', NULL, 'country'),
        if(trim(coalesce(state_province, state), ' ') <> '', NULL, 'state_province')
    ) AS missing_fields,
    count(*) OVER (PARTITION BY id) AS copies,
    count(*) FILTER (missing_fields = '') OVER (PARTITION BY id) AS valid_copies
FROM {{distinct_sightings}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, sighting_id DESC) = 1 AND missing_fields <> ''
