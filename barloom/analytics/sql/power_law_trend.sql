SELECT symbol, count(*) AS day_count, regr_intercept(y, x) AS intercept,
       regr_slope(y, x) AS exponent,
       corr(y, x) ** 2 AS r_squared, max(date_local) AS last_date,
       exp(intercept + exponent * last(x ORDER BY date_local)) AS trend_price,
       last(close ORDER BY date_local) / trend_price AS price_to_trend
FROM (
    SELECT *, ln(close) AS y, ln(date_local - genesis_date) AS x
    FROM {{daily_closes}}
    JOIN coin_schedules USING (coin)
    WHERE close > 0 AND date_local > genesis_date
)
GROUP BY symbol
HAVING count(*) >= 30 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
