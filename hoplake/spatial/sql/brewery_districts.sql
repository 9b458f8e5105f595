WITH hops AS (
    SELECT a.id, b.id AS other
    FROM {{located}} AS a JOIN {{located}} AS b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE {{great_circle_km}} <= 0.5
)
SELECT id, group_id AS district_id, group_size AS district_size
FROM {{reachable_groups(hops)}}
WHERE group_size >= 5
