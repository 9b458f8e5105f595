WITH visits AS (
    SELECT id, fetched_at::DATE AS fetch_date, min(fetched_at::DATE) OVER (PARTITION BY id) AS first_date
    FROM {{distinct_sightings}}
    WHERE id <> ''
),
calendar AS (
    SELECT unnest(generate_series(min(fetch_date), max(fetch_date), INTERVAL 1 DAY))::DATE AS fetch_date FROM visits
),
daily AS (
    SELECT
        fetch_date,
        count(id) AS sightings,
        count(DISTINCT id) AS distinct_ids,
        count(DISTINCT id) FILTER (first_date = fetch_date) AS new_ids
    FROM calendar LEFT JOIN visits USING (fetch_date)
    GROUP BY fetch_date
)
SELECT *, (sum(new_ids) OVER (ORDER BY fetch_date))::BIGINT AS known_ids FROM daily
