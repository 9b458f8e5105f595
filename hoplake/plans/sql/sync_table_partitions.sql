SELECT
    country,
    state_province,
    CASE WHEN partition_id IS NULL THEN 'added' WHEN stored IS NULL THEN 'dropped' ELSE 'kept' END AS action,
    coalesce(stored, 0) AS listings
FROM (SELECT country, state_province, count(*) AS stored FROM silver_snapshot GROUP BY ALL)
FULL JOIN catalog_partitions USING (country, state_province)
