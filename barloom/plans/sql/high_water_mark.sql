WITH marks AS (
    SELECT symbol, floor(epoch_us(max(close_time_utc)) / 1000)::BIGINT + 1 AS stored_ms
    FROM asset_hourly
    GROUP BY symbol
)
SELECT symbol, coalesce(stored_ms, 1483246800000) AS resume_ms,
       timezone('America/New_York', timezone('UTC', epoch_ms(resume_ms))) AS resume_local,
       if(stored_ms IS NULL, 'full', 'incremental') AS load_mode
FROM marks
FULL JOIN (SELECT DISTINCT symbol FROM candle_pages) USING (symbol)
