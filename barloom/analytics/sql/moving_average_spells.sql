WITH days AS (
    SELECT *, if(price_to_avg_ratio < 1, 'below', 'above') AS side,
           row_number() OVER (PARTITION BY symbol ORDER BY date_local)
           - row_number() OVER (PARTITION BY symbol, price_to_avg_ratio < 1 ORDER BY date_local)
               AS island
    FROM {{weekly_moving_average}}
    WHERE price_to_avg_ratio IS NOT NULL
)
SELECT symbol, min(date_local) AS start_date, max(date_local) AS end_date, side,
       count(*) AS day_count,
       min(price_to_avg_ratio) AS min_ratio, max(price_to_avg_ratio) AS max_ratio,
       min(weeks_in_window) = 200 AS warmed_up,
       max(date_local) = max(max(date_local)) OVER (PARTITION BY symbol) AS ongoing
FROM days
GROUP BY symbol, side, island
