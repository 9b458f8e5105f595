SELECT ts::DATE AS event_date, lower(event_type) AS event_type, count(*) AS total_events
FROM (
    SELECT * FROM events
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY ts DESC, user_id DESC, event_type DESC, value DESC, props DESC
    ) = 1
)
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type <> ''
GROUP BY 1, 2
