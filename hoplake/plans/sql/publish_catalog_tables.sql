WITH silver AS (SELECT * EXCLUDE (country, state_province), country, state_province FROM silver_snapshot),
layers AS (
    SELECT 'silver' AS layer, to_json(counts) AS counts FROM (SELECT count(COLUMNS(*)) FROM silver) AS counts
    UNION ALL
    SELECT 'gold', to_json(counts) FROM (SELECT count(COLUMNS(*)) FROM {{build_gold}}) AS counts
)
SELECT
    layer,
    column_name,
    list_position(json_keys(counts), column_name)::INTEGER AS ordinal,
    CASE
        WHEN column_name IN ('longitude', 'latitude') THEN 'double'
        WHEN starts_with(column_name, 'has_') THEN 'boolean'
        WHEN column_name = 'total_breweries' THEN 'bigint'
        ELSE 'string'
    END AS data_type,
    layer = 'silver' AND column_name IN ('country', 'state_province') AS is_partition,
    (counts ->> column_name)::BIGINT AS non_null_rows
FROM (SELECT *, unnest(json_keys(counts)) AS column_name FROM layers)
