WITH filled AS (SELECT *, coalesce(state_province, state) AS filled_state FROM {{distinct_sightings}})
SELECT
    fetched_at::DATE AS fetch_date,
    count(*) AS sightings,
    count(*) FILTER (brewery_type <> lower(brewery_type)) AS type_lowered,
    count(*) FILTER (address_1 IS NULL AND street IS NOT NULL) AS address_filled,
    count(*) FILTER (state_province IS NULL AND state IS NOT NULL) AS state_filled,
    count(*) FILTER (
        city <> {{title_case(city)}}
        OR country <> {{title_case(country)}}
        OR filled_state <> {{title_case(filled_state)}}
    ) AS place_rewritten,
    count(*) FILTER (regexp_matches(phone, '[^0-9]')) AS phone_stripped,
    count(*) FILTER (regexp_matches(postal_code, '[^0-9]')) AS postal_stripped,
    count(*) FILTER (
        '' IN (id, name, brewery_type, coalesce(address_1, street), address_2, address_3, website_url)
        OR '' IN (trim(city, ' '), trim(filled_state, ' '), trim(country, ' '))
        OR NOT regexp_matches(phone, '[0-9]')
        OR NOT regexp_matches(postal_code, '[0-9]')
    ) AS emptied,
    count(*) FILTER (
        coalesce('' IN (id, name, trim(country, ' '), trim(filled_state, ' ')), true)
    ) AS rejected
FROM filled
GROUP BY fetch_date
