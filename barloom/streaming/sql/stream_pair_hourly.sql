SELECT p.asset_symbol, p.equity_symbol, e.open_time_utc AS equity_time,
       a.open_time_utc AS asset_time,
       a.open AS asset_open, a.close AS asset_close, a.volume AS asset_volume,
       e.open AS equity_open, e.close AS equity_close, e.volume AS equity_volume
FROM {{listed_pairs}} p
JOIN equity_hourly e ON e.symbol = p.equity_symbol
JOIN asset_hourly a
  ON a.symbol = p.asset_symbol
 AND floor(epoch(a.open_time_utc) / 3600) = floor(epoch(e.open_time_utc) / 3600)
