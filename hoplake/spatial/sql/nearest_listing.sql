WITH nearest AS (
    SELECT a.id, b.id AS nearest_id, {{great_circle_km}} AS distance_km
    FROM {{located}} AS a JOIN {{located}} AS b ON b.latitude BETWEEN a.latitude - 0.25 AND a.latitude + 0.25
    WHERE a.id <> b.id AND distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance_km, b.id) = 1
)
SELECT id, nearest_id, distance_km FROM {{located}} LEFT JOIN nearest USING (id)
