SELECT country, state_province, city, brewery_type, count(*) AS total_breweries
FROM {{build_silver}}
GROUP BY ALL
