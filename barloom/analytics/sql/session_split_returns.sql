WITH trading AS (SELECT DISTINCT symbol, date_local FROM equity_daily), spans AS (
    SELECT symbol, min(date_local) AS first_date, max(date_local) AS last_date FROM trading
    GROUP BY ALL
)
SELECT p.asset_symbol, p.equity_symbol, year(a.date_local) AS year,
       CASE WHEN t.symbol IS NULL THEN 'closed_day'
            WHEN hour(open_time_local) BETWEEN 9 AND 15 THEN 'session'
            ELSE 'off_hours' END AS segment,
       count(*) AS bars, sum(trades)::BIGINT AS trades, product(close / open) AS growth
FROM {{listed_pairs}} p
JOIN spans s ON s.symbol = p.equity_symbol
JOIN {{current_bars}} a
    ON a.symbol = p.asset_symbol AND a.date_local BETWEEN first_date AND last_date
LEFT JOIN trading t ON t.symbol = p.equity_symbol AND t.date_local = a.date_local
WHERE open > 0 AND close > 0
GROUP BY ALL
