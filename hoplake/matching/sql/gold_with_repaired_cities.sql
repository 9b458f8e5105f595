SELECT country, state_province, canonical_city AS city, brewery_type, count(*) AS total_breweries
FROM {{latest_clean_listings}} LEFT JOIN {{city_spelling_repair}} USING (country, state_province, city)
GROUP BY ALL
