WITH counted AS (
    SELECT field_name, spelling, count(*) AS times
    FROM {{distinct_sightings}} UNPIVOT (spelling FOR field_name IN (city, state_province, country))
    GROUP BY ALL
)
SELECT
    field_name,
    {{title_case(spelling)}} AS clean_name,
    sum(times)::BIGINT AS sightings,
    count(*) AS spellings,
    first(spelling ORDER BY times DESC, spelling) AS top_spelling
FROM counted
WHERE trim(spelling, ' ') <> ''
GROUP BY 1, 2
