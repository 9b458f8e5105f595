WITH offers AS (
    SELECT
        object ->> 'id' AS id, folder_date, line_text,
        CASE WHEN json_type(object, '$.county') = 'VARCHAR' THEN object ->> 'county' END AS county,
        CASE WHEN json_type(object, '$.rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(object ->> 'rating' AS DOUBLE) END AS rating,
        CASE WHEN json_type(object, '$.verified') = 'BOOLEAN' THEN (object ->> 'verified') = 'true' END AS verified,
        CASE WHEN json_type(object, '$.tags') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(object, '$.tags[*]'))
            THEN coalesce(array_to_string(object ->> '$.tags[*]', ','), '') END AS tags_text
    FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS object FROM bronze_lines)
), latest AS (
    SELECT
        id,
        any_value(county ORDER BY folder_date DESC, line_text DESC) AS county,
        any_value(rating ORDER BY folder_date DESC, line_text DESC) AS rating,
        any_value(verified ORDER BY folder_date DESC, line_text DESC) AS verified,
        any_value(tags_text ORDER BY folder_date DESC, line_text DESC) AS tags_text
    FROM offers GROUP BY id
)
SELECT id, name, country, state_province, county, rating, verified, tags_text
FROM silver_snapshot LEFT JOIN latest USING (id)
