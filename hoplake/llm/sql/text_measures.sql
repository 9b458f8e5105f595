-- The measures of each document that the quality rules take without a model.
WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three_words
    FROM placed WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
),
covered AS (
    SELECT row_no, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM windows WHERE three_words IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three_words) > 1)
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN (SELECT row_no, count(DISTINCT place) AS repeated FROM covered GROUP BY row_no) USING (row_no)
