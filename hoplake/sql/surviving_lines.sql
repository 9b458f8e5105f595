-- The cleaned record that silver keeps of each id's lines, valid or not.
WITH winners AS (
    SELECT * FROM {{parsed($input)}}
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY folder_date DESC, name DESC, brewery_type DESC, address_1 DESC, address_2 DESC, address_3 DESC,
            city DESC, state_province DESC, postal_code DESC, country DESC, longitude DESC, latitude DESC,
            phone DESC, website_url DESC, state DESC, street DESC
    ) = 1
)
SELECT * FROM {{cleaned(winners)}}
