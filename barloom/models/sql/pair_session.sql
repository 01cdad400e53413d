SELECT p.asset_symbol, p.equity_symbol, e.* EXCLUDE (symbol),
       round(((equity_close - equity_open) / nullif(equity_open, 0) * 100)::DECIMAL(38, 9),
           4)::DOUBLE
           AS equity_return_pct,
       a.* EXCLUDE (symbol, date_local)
FROM {{listed_pairs}} p
JOIN {{stage_equity_daily}} e ON e.symbol = p.equity_symbol
JOIN {{session_bars}} a ON a.symbol = p.asset_symbol AND a.date_local = e.date_local
