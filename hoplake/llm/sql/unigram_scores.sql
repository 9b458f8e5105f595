-- Each document's log10 probability under add-one unigrams. A space, which no word holds, stands for the end.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out, text
    FROM documents
),
tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM (
        SELECT *, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM numbered
    )
),
counts AS (SELECT token, count(*) AS occurrences FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(occurrences), 0)::BIGINT AS train_tokens, count(*) AS types FROM counts)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(occurrences) AS n_known, train_tokens,
    sum(log10((coalesce(occurrences, 0) + 1) / (train_tokens + types + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, train_tokens
