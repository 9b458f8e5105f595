WITH counted AS (
    SELECT field_name, value, count(*) AS times
    FROM (SELECT * EXCLUDE (sighting_id, fetched_at, landed_at, longitude, latitude) FROM listing_sightings)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    field_name,
    sum(times)::BIGINT AS row_count,
    sum(if(value IS NULL, times, 0))::BIGINT AS null_count,
    sum(if(value = '', times, 0))::BIGINT AS empty_count,
    sum(if(value LIKE ' %' OR value LIKE '% ', times, 0))::BIGINT AS padded_count,
    count(value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY times DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(if(value IS NULL, 0, times)) AS top_count
FROM counted
GROUP BY field_name
