SELECT country, state_province, city, brewery_type, count(*) AS total_breweries
FROM silver_snapshot
GROUP BY ALL
