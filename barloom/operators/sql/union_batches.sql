SELECT * FROM asset_hourly UNION ALL BY NAME SELECT * FROM {{conform_schema}}
