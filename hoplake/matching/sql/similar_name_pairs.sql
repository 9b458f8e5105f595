WITH named AS (
    SELECT id, country, state_province, city, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS letters
    FROM silver_snapshot
    WHERE length(letters) >= 8
)
SELECT * FROM (
    SELECT a.id AS id_a, b.id AS id_b, {{edit_distance([a.letters, b.letters])}}::INTEGER AS edits
    FROM named AS a JOIN named AS b USING (country, state_province, city)
    WHERE a.id < b.id AND abs(length(a.letters) - length(b.letters)) <= 2
)
WHERE edits <= 2
