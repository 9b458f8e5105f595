WITH counted AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (trim(name, ' ') = '') AS blank_name,
        count(*) FILTER (city IS NULL) AS missing_city,
        count(*) FILTER (brewery_type IS NULL) AS missing_type,
        count(*) FILTER (has_phone AND cleaned_phone IS NULL) AS phone_flag,
        count(*) FILTER (has_website AND website_url IS NULL) AS website_flag,
        count(*) FILTER (
            has_geolocation AND (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE
        ) AS coordinate_range,
        count(*) FILTER (regexp_matches(concat(city, state_province, country), '[\t\x{A0}]')) AS hidden_white_space
    FROM silver_snapshot
)
SELECT check_name, checked_rows, failing_rows, 100 * failing_rows <= checked_rows AS passed
FROM counted UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (checked_rows))))
