SELECT symbol, week_start,
       round(
           (avg(weekly_close) OVER (PARTITION BY symbol ORDER BY week_start ROWS 199 PRECEDING))
           ::DECIMAL(38, 7), 2
       )::DOUBLE AS moving_avg
FROM {{weekly_close}}
