WITH reported AS {{last_daily_values}}, days AS (
    SELECT price.date_local, count(*) AS members,
           sum(price.value / previous.value * cap.value) / sum(cap.value) AS growth
    FROM reported price
    JOIN reported previous
        ON previous.coin = price.coin AND previous.date_local = price.date_local - 1
    JOIN reported cap ON cap.coin = price.coin AND cap.date_local = previous.date_local
    WHERE price.series = 'prices' AND previous.series = 'prices' AND cap.series = 'market_caps'
    GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (ORDER BY date_local) AS index_level FROM days
