-- An average that starts at x1 and moves a share a of the way each day is the weighted sum in
-- which x1 counts (1 - a) ^ age and every later value a * (1 - a) ^ age.
WITH days AS (
    SELECT symbol, date_local, close, row_number() OVER history AS n,
           close - lag(close) OVER history AS change
    FROM {{daily_closes}}
    WHERE close > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY date_local)
), terms AS (
    SELECT d.symbol, d.date_local, d.close, past.close AS price, past.change, past.n,
           d.n - past.n AS age,
           if(past.n = 2, 1, 1 / 14) * (13 / 14) ** age AS rsi_weight
    FROM days d
    JOIN days past ON past.symbol = d.symbol AND past.n <= d.n
)
SELECT symbol, date_local, close,
       sum(price * if(n = 1, 1, 2 / 13) * (11 / 13) ** age) AS ema_12,
       sum(price * if(n = 1, 1, 2 / 27) * (25 / 27) ** age) AS ema_26,
       sum(price * if(n = 1, 1, 2 / 201) * (199 / 201) ** age) AS ema_200,
       100 * sum(greatest(change, 0) * rsi_weight) / nullif(sum(abs(change) * rsi_weight), 0)
           AS rsi_14
FROM terms
GROUP BY ALL
