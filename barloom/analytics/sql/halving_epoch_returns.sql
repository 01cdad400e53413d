WITH days AS (
    SELECT symbol, date_local, close,
           least((date_local - genesis_date) * blocks_per_day // epoch_blocks, epochs) AS epoch_no
    FROM {{daily_closes}}
    JOIN coin_schedules USING (coin)
    WHERE close > 0 AND date_local >= genesis_date
), peaks AS (
    SELECT symbol, epoch_no, first(date_local ORDER BY close DESC, date_local) AS peak_date
    FROM days GROUP BY ALL
)
SELECT symbol, epoch_no, min(date_local) AS first_date, max(date_local) AS last_date,
       count(*) AS day_count,
       last(close ORDER BY date_local) / first(close ORDER BY date_local) AS growth,
       max(close) AS peak_close, peak_date,
       min(close) FILTER (date_local >= peak_date) AS low_after_peak
FROM days
JOIN peaks USING (symbol, epoch_no)
GROUP BY ALL
