SELECT p.asset_symbol, p.equity_symbol, e.date_local, a.close AS asset_close,
       e.close AS equity_close
FROM {{listed_pairs}} p
JOIN equity_daily e ON e.symbol = p.equity_symbol
JOIN {{daily_closes}} a ON a.symbol = p.asset_symbol AND a.date_local = e.date_local
