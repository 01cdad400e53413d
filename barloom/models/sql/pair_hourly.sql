SELECT p.asset_symbol, p.equity_symbol, e.open_time_local,
       a.open AS asset_open, a.high AS asset_high, a.low AS asset_low, a.close AS asset_close,
       a.volume AS asset_volume, e.* EXCLUDE (symbol, open_time_local, open_time_utc)
FROM {{listed_pairs}} p
JOIN {{stage_equity_hourly}} e ON e.symbol = p.equity_symbol
JOIN asset_hourly a ON a.symbol = p.asset_symbol AND a.open_time_local = e.open_time_local
