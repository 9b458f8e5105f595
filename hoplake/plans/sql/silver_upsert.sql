WITH newer AS {{latest_clean_listings}}
SELECT * FROM newer
UNION ALL BY NAME
SELECT * FROM silver_snapshot ANTI JOIN newer USING (id)
