WITH matches AS (
    SELECT p.*, lag_hours, (a.close - a.open) / a.open AS x, (e.close - e.open) / e.open AS y
    FROM {{listed_pairs}} p
    JOIN {{settled_equity_hourly}} e ON e.symbol = p.equity_symbol
    JOIN range(-6, 7) AS lags(lag_hours) ON e.open > 0 AND e.close > 0
    JOIN {{current_bars}} a
      ON a.symbol = p.asset_symbol
     AND epoch(a.open_time_utc) = (floor(epoch(e.open_time_utc) / 3600) - lag_hours) * 3600
    WHERE a.open > 0 AND a.close > 0
)
SELECT asset_symbol, equity_symbol, lag_hours, count(*) AS observations,
       CASE WHEN count(*) >= 10 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END
           AS correlation
FROM matches
GROUP BY ALL
