WITH totals AS (
    SELECT
        (4 - bit_count(grouping(country, state_province, city, brewery_type)))::INTEGER AS depth,
        country, state_province, city, brewery_type,
        count(*) AS total_breweries
    FROM silver_snapshot
    GROUP BY ROLLUP (country, state_province, city, brewery_type)
)
SELECT
    *,
    CASE WHEN depth > 0 THEN total_breweries / sum(total_breweries) OVER (
        PARTITION BY depth, [country, state_province, city][1:depth - 1]
    ) END AS share_of_parent
FROM totals
