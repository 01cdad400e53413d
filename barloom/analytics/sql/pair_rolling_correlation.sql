WITH windows AS (
    SELECT asset_symbol, equity_symbol, date_local, count(*) OVER recent AS observations,
           observations >= 10 AND count(DISTINCT x) OVER recent > 1
               AND count(DISTINCT y) OVER recent > 1 AS usable,
           corr(y, x) OVER recent AS r, regr_slope(y, x) OVER recent AS slope,
           stddev(y) OVER recent / stddev(x) OVER recent AS ratio
    FROM (SELECT *, asset_return_pct AS x, equity_return_pct AS y FROM {{pair_close_returns}})
    WHERE x IS NOT NULL
    WINDOW recent AS (PARTITION BY asset_symbol, equity_symbol
        ORDER BY date_local ROWS 29 PRECEDING)
)
SELECT asset_symbol, equity_symbol, date_local, observations, if(usable, r, NULL) AS correlation,
       if(usable, slope, NULL) AS beta, if(usable, ratio, NULL) AS volatility_ratio
FROM windows
