WITH lead_market AS (
    SELECT symbol FROM asset_hourly GROUP BY symbol ORDER BY sum(trades) DESC, symbol LIMIT 1
), fits AS (
    SELECT year(e.date_local) AS year, a.symbol AS asset_symbol, e.symbol AS equity_symbol,
           count(*) AS observations, corr(return_pct, asset_return_pct) AS correlation,
           regr_slope(return_pct, asset_return_pct) AS beta
    FROM {{session_bars}} a
    JOIN lead_market USING (symbol)
    JOIN {{return_pct}} e ON e.date_local = a.date_local
    WHERE return_pct IS NOT NULL AND asset_return_pct IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 20 AND count(DISTINCT return_pct) > 1
        AND count(DISTINCT asset_return_pct) > 1
)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY correlation DESC, equity_symbol)
       AS place,
       * EXCLUDE (year)
FROM fits
QUALIFY place <= 20
