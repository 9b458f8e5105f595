-- Records after the silver rules, with is_valid. Other columns pass through.
SELECT *, id IS NOT NULL AND name IS NOT NULL AND country IS NOT NULL AND state_province IS NOT NULL AS is_valid
FROM (
    SELECT
        * EXCLUDE (state, street) REPLACE (
            nullif(id, '') AS id,
            nullif(name, '') AS name,
            nullif(lower(brewery_type), '') AS brewery_type,
            nullif(coalesce(address_1, street), '') AS address_1,
            nullif(address_2, '') AS address_2,
            nullif(address_3, '') AS address_3,
            nullif({{title_case(city)}}, '') AS city,
            nullif({{title_case(coalesce(state_province, state))}}, '') AS state_province,
            nullif(postal_code, '') AS postal_code,
            nullif({{title_case(country)}}, '') AS country,
            nullif(phone, '') AS phone,
            nullif(website_url, '') AS website_url
        ),
        raw.website_url IS NOT NULL AS has_website,
        raw.phone IS NOT NULL AS has_phone,
        raw.latitude IS NOT NULL AND raw.longitude IS NOT NULL AS has_geolocation,
        nullif(regexp_replace(raw.phone, '[^0-9]', '', 'g'), '') AS cleaned_phone,
        nullif(regexp_replace(raw.postal_code, '[^0-9]', '', 'g'), '') AS cleaned_postal_code
    FROM $input AS raw
)
