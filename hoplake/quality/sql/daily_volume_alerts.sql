WITH calendar AS (
    SELECT unnest(generate_series(min(folder_date), max(folder_date), INTERVAL 1 DAY))::DATE AS folder_date
    FROM bronze_lines
),
daily AS (
    SELECT folder_date, count(line_id) AS line_count, count(*) FILTER (landed_at::DATE > folder_date) AS late_lines
    FROM calendar LEFT JOIN bronze_lines USING (folder_date)
    GROUP BY folder_date
),
compared AS (
    SELECT *, CASE WHEN count(*) OVER week = 7 THEN quantile_disc(line_count, 0.5) OVER week END AS baseline
    FROM daily
    WINDOW week AS (ORDER BY folder_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT
    *,
    CASE
        WHEN line_count = 0 THEN 'missing'
        WHEN baseline IS NULL THEN 'unknown'
        WHEN line_count < baseline / 2 THEN 'low'
        WHEN line_count > baseline * 2 THEN 'high'
        ELSE 'normal'
    END AS status
FROM compared
