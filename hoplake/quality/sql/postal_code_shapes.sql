SELECT
    country,
    regexp_replace(regexp_replace(postal_code, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS listings,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share,
    count(DISTINCT postal_code) AS distinct_codes,
    count(DISTINCT cleaned_postal_code) AS distinct_cleaned
FROM silver_snapshot
WHERE postal_code IS NOT NULL
GROUP BY country, shape
