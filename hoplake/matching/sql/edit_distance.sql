-- The edit distance between the two texts of a list, counted in code points. DuckDB's own function
-- counts bytes, so each of the pair's characters is first replaced by a one-byte stand-in.
SELECT levenshtein(translate(pair[1], alphabet, stand_ins), translate(pair[2], alphabet, stand_ins))
FROM (
    SELECT
        $input AS pair,
        array_to_string(list_distinct(regexp_extract_all(pair[1] || pair[2], '(?s).')), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS stand_ins
)
