SELECT * FROM silver_snapshot WHERE country = 'Federated Marlands' AND state_province = 'West Calvora'
