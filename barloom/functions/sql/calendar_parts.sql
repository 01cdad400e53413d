SELECT symbol, open_time_local, year, month, hour FROM {{stage_asset_hourly}}
