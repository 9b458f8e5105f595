WITH RECURSIVE spellings AS (
    SELECT country, state_province, city, count(*) AS sightings
    FROM {{cleaned_sightings}}
    WHERE is_valid AND city IS NOT NULL
    GROUP BY ALL
),
pointers AS (
    SELECT country, state_province, a.city AS canonical_city, first(b.city ORDER BY b.sightings DESC, b.city) AS target
    FROM spellings AS a JOIN spellings AS b USING (country, state_province)
    WHERE b.sightings > a.sightings AND {{edit_distance([a.city, b.city])}} = 1
    GROUP BY ALL
),
followed AS (
    SELECT *, city AS canonical_city, 0 AS hops FROM spellings
    UNION ALL
    SELECT country, state_province, city, sightings, target, hops + 1
    FROM followed JOIN pointers USING (country, state_province, canonical_city)
)
SELECT * FROM followed QUALIFY hops = max(hops) OVER (PARTITION BY country, state_province, city)
