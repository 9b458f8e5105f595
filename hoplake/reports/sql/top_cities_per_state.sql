WITH counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY country, state_province) AS in_state,
        count(brewery_type) OVER (PARTITION BY country, state_province, city, brewery_type) AS of_type
    FROM silver_snapshot
)
SELECT
    country,
    state_province,
    row_number() OVER (PARTITION BY country, state_province ORDER BY count(*) DESC, city)::INTEGER AS city_rank,
    city,
    count(*) AS listings,
    count(*) / max(in_state) AS state_share,
    first(brewery_type ORDER BY of_type DESC, brewery_type) AS top_type
FROM counted
WHERE city IS NOT NULL
GROUP BY country, state_province, city
QUALIFY city_rank <= 3
