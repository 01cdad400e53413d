SELECT asset_symbol, equity_symbol, open_time_local, asset_close, equity_close FROM {{pair_hourly}}
