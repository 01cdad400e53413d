WITH days AS (
    SELECT *, date_trunc('month', date_local) AS month FROM {{pair_close_returns}}
    WHERE previous_date IS NOT NULL
), models AS (
    SELECT m.*, count(*) AS training_rows,
           regr_intercept(equity_return_pct, asset_return_pct) AS alpha,
           regr_slope(equity_return_pct, asset_return_pct) AS beta
    FROM (SELECT DISTINCT asset_symbol, equity_symbol, month FROM days) m
    JOIN days d ON d.asset_symbol = m.asset_symbol AND d.equity_symbol = m.equity_symbol
        AND d.month < m.month
    GROUP BY ALL
    HAVING count(*) >= 10 AND count(DISTINCT asset_return_pct) > 1
)
SELECT asset_symbol, equity_symbol, date_local, training_rows, alpha, beta, asset_return_pct,
       equity_return_pct, alpha + beta * asset_return_pct AS predicted_pct
FROM days
JOIN models USING (asset_symbol, equity_symbol, month)
