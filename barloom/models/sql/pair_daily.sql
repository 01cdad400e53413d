SELECT p.asset_symbol, p.equity_symbol, e.date_local,
       a.open AS asset_open, a.high AS asset_high, a.low AS asset_low, a.close AS asset_close,
       a.volume AS asset_volume, a.daily_return_pct AS asset_daily_return_pct,
       e.* EXCLUDE (symbol, date_local),
       round(((equity_close - equity_open) / nullif(equity_open, 0) * 100)::DECIMAL(38, 9),
           4)::DOUBLE
           AS equity_daily_return_pct
FROM {{listed_pairs}} p
JOIN {{stage_equity_daily}} e ON e.symbol = p.equity_symbol
JOIN {{daily_bars}} a ON a.symbol = p.asset_symbol AND a.date_local = e.date_local
