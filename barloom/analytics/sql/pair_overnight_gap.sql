WITH bars AS (SELECT * FROM {{current_bars}} WHERE close > 0), days AS (
    SELECT *, lag(date_local) OVER equity AS previous_date, lag(close) OVER equity AS previous_close
    FROM {{settled_equity_daily}}
    WINDOW equity AS (PARTITION BY symbol ORDER BY date_local)
)
SELECT p.asset_symbol, p.equity_symbol, e.date_local, previous_date,
       e.date_local - previous_date - 1 AS closed_days,
       (morning.close - evening.close) / evening.close * 100 AS asset_move_pct,
       (e.open - previous_close) / previous_close * 100 AS equity_gap_pct
FROM {{listed_pairs}} p
JOIN days e ON e.symbol = p.equity_symbol
JOIN bars evening ON evening.symbol = p.asset_symbol
    AND evening.open_time_local = previous_date + TIME '15:00'
JOIN bars morning ON morning.symbol = p.asset_symbol
    AND morning.open_time_local = e.date_local + TIME '08:00'
WHERE e.open > 0 AND previous_close > 0
