SELECT * FROM asset_hourly
