-- The attempts that the retry policy would have made.
SELECT *, row_number() OVER in_order AS try_no
FROM {{judged_attempts}}
WINDOW in_order AS (PARTITION BY request_id ORDER BY attempt_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY try_no <= 5 AND NOT coalesce(bool_or(elements IS NOT NULL OR is_refused) OVER in_order, false)
