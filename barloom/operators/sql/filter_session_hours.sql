SELECT * FROM asset_hourly WHERE hour(open_time_local) BETWEEN 9 AND 15
