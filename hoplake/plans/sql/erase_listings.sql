WITH listings AS (
    SELECT *, brewery_type IS DISTINCT FROM 'closed' AS stays FROM silver_snapshot
), lines AS (
    SELECT folder_date, id, coalesce(stays, true) AS stays
    FROM {{parsed(bronze_lines)}} LEFT JOIN listings USING (id)
)
SELECT
    'bronze' AS layer, folder_date, NULL::VARCHAR AS country, NULL::VARCHAR AS state_province,
    count(*) AS rows_before, count(*) FILTER (stays) AS rows_after, count(DISTINCT id) FILTER (stays) AS listings_after
FROM lines GROUP BY folder_date
UNION ALL
SELECT 'silver', NULL, country, state_province, count(*), count(*) FILTER (stays), count(*) FILTER (stays)
FROM listings GROUP BY country, state_province
UNION ALL
SELECT
    'gold', NULL, country, state_province,
    count(DISTINCT (city, brewery_type)), count(DISTINCT (city, brewery_type)) FILTER (stays), count(*) FILTER (stays)
FROM listings GROUP BY country, state_province
