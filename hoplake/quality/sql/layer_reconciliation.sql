WITH classed AS (
    SELECT
        line.folder_date,
        CASE
            WHEN regexp_full_match(line.line_text, '[ \t]*') THEN 'blank'
            WHEN coalesce(line.id, '') = '' THEN 'no_id'
            WHEN kept.line_id IS NULL THEN 'superseded'
            WHEN NOT kept.is_valid THEN 'incomplete'
            ELSE 'in_silver'
        END AS fate
    FROM {{parsed(bronze_lines)}} AS line
    LEFT JOIN {{surviving_lines(bronze_lines)}} AS kept ON kept.line_id = line.line_id
)
SELECT
    folder_date,
    count(*) AS line_count,
    count(*) FILTER (fate = 'blank') AS blank,
    count(*) FILTER (fate = 'no_id') AS no_id,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'incomplete') AS incomplete,
    count(*) FILTER (fate = 'in_silver') AS in_silver
FROM classed
GROUP BY folder_date
