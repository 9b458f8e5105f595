WITH rebuilt AS {{latest_clean_listings}},
earlier AS (SELECT id, country, state_province, to_json(silver_snapshot) AS content FROM silver_snapshot),
later AS (SELECT id, country, state_province, to_json(rebuilt) AS content FROM rebuilt)
SELECT
    id,
    CASE WHEN earlier.id IS NULL THEN 'insert' WHEN later.id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    CASE WHEN change_type = 'update' THEN array_to_string(
        list_filter(
            json_keys(earlier.content),
            lambda field: (earlier.content ->> field) IS DISTINCT FROM (later.content ->> field)
        ),
        ','
    ) END AS changed_columns,
    earlier.country AS old_country,
    earlier.state_province AS old_state_province,
    later.country AS new_country,
    later.state_province AS new_state_province
FROM earlier FULL JOIN later USING (id)
WHERE earlier.content IS DISTINCT FROM later.content
