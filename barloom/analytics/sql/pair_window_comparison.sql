WITH days(basis, asset_symbol, equity_symbol, date_local, x, y) AS (
    SELECT 'full_day', asset_symbol, equity_symbol, date_local, asset_daily_return_pct,
           equity_daily_return_pct
    FROM {{pair_daily}}
    UNION ALL
    SELECT 'session', asset_symbol, equity_symbol, date_local, asset_return_pct, equity_return_pct
    FROM {{pair_session}}
)
SELECT asset_symbol, equity_symbol, year(date_local) AS year, basis, count(*) AS observations,
       avg((sign(x) = sign(y))::INTEGER) AS same_sign_share,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END
           AS correlation,
       CASE WHEN correlation IS NOT NULL THEN regr_slope(y, x) END AS beta
FROM days
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY 1, 2, 3, 4
