WITH earlier AS (SELECT id, country, state_province, city, brewery_type FROM silver_snapshot),
later AS (SELECT id, country, state_province, city, brewery_type FROM {{silver_upsert}})
SELECT
    country, state_province, city, brewery_type,
    count(*) FILTER (part = 'earlier') AS old_total,
    count(*) FILTER (part = 'gained') AS gained,
    count(*) FILTER (part = 'lost') AS lost,
    count(*) FILTER (part = 'later') AS total_breweries
FROM (
    SELECT 'earlier' AS part, * FROM earlier
    UNION ALL SELECT 'later', * FROM later
    UNION ALL SELECT 'gained', * FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT 'lost', * FROM (FROM earlier EXCEPT FROM later)
)
GROUP BY country, state_province, city, brewery_type
HAVING gained + lost > 0
