SELECT country, state_province, city, brewery_type, count(*) AS total_breweries
FROM {{latest_clean_listings}}
GROUP BY ALL
