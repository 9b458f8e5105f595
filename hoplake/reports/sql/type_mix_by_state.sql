SELECT *, state_share / country_share AS concentration
FROM (
    SELECT DISTINCT
        country, state_province, brewery_type,
        count(*) OVER (PARTITION BY country, state_province, brewery_type) AS listings,
        listings / count(*) OVER (PARTITION BY country, state_province) AS state_share,
        count(*) OVER (PARTITION BY country, brewery_type) / count(*) OVER (PARTITION BY country) AS country_share
    FROM silver_snapshot
)
