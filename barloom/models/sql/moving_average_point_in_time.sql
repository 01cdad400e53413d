WITH known AS (
    SELECT d.symbol, d.date_local, d.close AS price_usd,
           CASE WHEN d.date_local - w.week_start < 7 THEN d.close ELSE w.weekly_close END AS close
    FROM {{daily_closes}} d
    JOIN {{weekly_close}} w ON w.symbol = d.symbol AND w.week_start <= d.date_local
    QUALIFY row_number() OVER (PARTITION BY d.symbol, d.date_local
        ORDER BY w.week_start DESC) <= 200
)
SELECT symbol, date_local, price_usd, round(avg(close)::DECIMAL(38, 7), 2)::DOUBLE AS moving_avg,
       count(*) AS weeks_in_window,
       CASE WHEN moving_avg > 0 THEN round((price_usd / moving_avg)::DECIMAL(38, 9), 4)::DOUBLE END
           AS price_to_avg_ratio
FROM known
GROUP BY symbol, date_local, price_usd
