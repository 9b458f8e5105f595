WITH centres AS (
    SELECT
        country, state_province, city,
        list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS latitude,
        list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS longitude
    FROM {{located}}
    GROUP BY country, state_province, city
    HAVING count(*) >= 5
)
SELECT id, 'far_from_city' AS problem, {{great_circle_km}} AS distance_km
FROM {{located}} AS a JOIN centres AS b USING (country, state_province, city)
WHERE distance_km > 100
UNION ALL
SELECT
    id,
    CASE
        WHEN latitude IS NULL OR longitude IS NULL THEN 'incomplete'
        WHEN latitude = 0 AND longitude = 0 THEN 'zero'
        ELSE 'out_of_range'
    END,
    NULL
FROM silver_snapshot ANTI JOIN {{located}} USING (id)
WHERE latitude IS NOT NULL OR longitude IS NOT NULL
