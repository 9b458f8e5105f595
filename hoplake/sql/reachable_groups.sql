-- The least id and the number of ids that each id reaches over links, which must include its link to itself.
WITH RECURSIVE reached AS (
    SELECT id, other FROM $input
    UNION
    SELECT reached.id, step.other FROM reached JOIN $input AS step ON step.id = reached.other
)
SELECT id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reached GROUP BY id
