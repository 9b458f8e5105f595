SELECT
    ['country_type', 'country', 'type', 'all'][grouping(country, brewery_type) + 1] AS grain,
    country,
    brewery_type,
    count(*) AS listings,
    count(*) FILTER (has_website) AS with_website,
    count(*) FILTER (has_phone) AS with_phone,
    count(*) FILTER (has_geolocation) AS with_geolocation,
    count(*) FILTER (has_website AND has_phone AND has_geolocation) AS with_all,
    with_all / nullif(listings, 0) AS complete_share
FROM silver_snapshot
GROUP BY CUBE (country, brewery_type)
