WITH placed AS (
    SELECT *, floor(4 * latitude)::INTEGER AS cell_y, floor(4 * longitude)::INTEGER AS cell_x FROM {{located}}
)
SELECT
    cell_y,
    cell_x,
    count(*) AS listings,
    avg(latitude) AS mean_latitude,
    avg(longitude) AS mean_longitude,
    first(brewery_type ORDER BY of_type DESC, brewery_type) AS top_type
FROM (SELECT *, count(brewery_type) OVER (PARTITION BY cell_y, cell_x, brewery_type) AS of_type FROM placed)
GROUP BY cell_y, cell_x
