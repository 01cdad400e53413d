SELECT p.asset_symbol, p.equity_symbol, e.date_local, lag(e.date_local) OVER pair AS previous_date,
       asset_close, e.close AS equity_close,
       (asset_close - lag(asset_close) OVER pair) / lag(asset_close) OVER pair * 100
           AS asset_return_pct,
       (e.close - lag(e.close) OVER pair) / lag(e.close) OVER pair * 100 AS equity_return_pct,
       100 * asset_close / first(asset_close) OVER pair AS asset_index,
       100 * e.close / first(e.close) OVER pair AS equity_index,
       e.close / asset_close AS price_ratio
FROM {{listed_pairs}} p
JOIN {{settled_equity_daily}} e ON e.symbol = p.equity_symbol
JOIN {{session_bars}} a ON a.symbol = p.asset_symbol AND a.date_local = e.date_local
WHERE asset_close > 0 AND e.close > 0
WINDOW pair AS (PARTITION BY p.asset_symbol, p.equity_symbol ORDER BY e.date_local)
