WITH days AS (
    SELECT asset_symbol, equity_symbol, date_local, ln(asset_close) AS x, ln(equity_close) AS y
    FROM {{pair_close_returns}}
), lines AS (
    SELECT asset_symbol, equity_symbol, count(*) AS observations,
           regr_intercept(y, x) AS intercept, regr_slope(y, x) AS hedge_ratio
    FROM days
    GROUP BY ALL
    HAVING count(*) >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
), residuals AS (
    SELECT lines.*, y - intercept - hedge_ratio * x AS e,
           lag(y - intercept - hedge_ratio * x) OVER (
               PARTITION BY asset_symbol, equity_symbol ORDER BY date_local
           ) AS earlier
    FROM days
    JOIN lines USING (asset_symbol, equity_symbol)
), slopes AS (
    SELECT asset_symbol, equity_symbol, sum(earlier * (e - earlier)) / sum(earlier ** 2) AS slope
    FROM residuals
    GROUP BY ALL
)
SELECT asset_symbol, equity_symbol, observations, intercept, hedge_ratio,
       if(least(sum(e ** 2), sum((e - earlier - slope * earlier) ** 2)) >= 1e-12, slope, NULL)
           AS reversion,
       reversion / sqrt(
           sum((e - earlier - slope * earlier) ** 2) / (observations - 2) / sum(earlier ** 2)
       ) AS t_statistic,
       CASE WHEN reversion > -1 AND reversion < 0 THEN -ln(2) / ln(1 + reversion) END AS half_life
FROM residuals
JOIN slopes USING (asset_symbol, equity_symbol)
GROUP BY asset_symbol, equity_symbol, observations, intercept, hedge_ratio, slope
