WITH contacts AS (
    SELECT id, 'id' AS kind, id AS value FROM silver_snapshot
    UNION ALL
    SELECT id, 'phone', cleaned_phone FROM silver_snapshot
    WHERE length(cleaned_phone) >= 7 AND cleaned_phone <> repeat(cleaned_phone[1], length(cleaned_phone))
    UNION ALL
    SELECT id, 'site', rtrim({{bare_url(website_url)}}, '/') AS site FROM silver_snapshot WHERE contains(site, '.')
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM contacts AS a JOIN contacts AS b USING (kind, value))
SELECT * FROM {{reachable_groups(links)}}
