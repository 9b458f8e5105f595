SELECT
    CASE WHEN folder_date >= DATE '2025-01-06' OR (id <> '' AND row_number() OVER (
        PARTITION BY id
        ORDER BY folder_date DESC, name DESC, brewery_type DESC, address_1 DESC, address_2 DESC, address_3 DESC,
            city DESC, state_province DESC, postal_code DESC, country DESC, longitude DESC, latitude DESC,
            phone DESC, website_url DESC, state DESC, street DESC, line_text DESC
    ) = 1) THEN 'bronze' ELSE 'archive' END AS store,
    folder_date,
    line_text
FROM {{parsed(bronze_lines)}}
