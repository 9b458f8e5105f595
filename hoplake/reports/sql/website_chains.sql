SELECT
    host,
    count(*) AS listings,
    count(DISTINCT (country, state_province, city)) FILTER (city IS NOT NULL) AS cities,
    count(DISTINCT country) AS countries
FROM (SELECT *, string_split_regex({{bare_url(website_url)}}, '[/:?#]')[1] AS host FROM silver_snapshot)
WHERE contains(host, '.')
GROUP BY host
HAVING cities >= 2
