WITH days AS (
    SELECT *, close = max(close) OVER (PARTITION BY symbol ORDER BY date_local) AS is_peak
    FROM {{daily_closes}}
    WHERE close > 0
), peaks AS (
    SELECT symbol, date_local AS peak_date, close AS peak_close,
           lead(date_local) OVER (PARTITION BY symbol ORDER BY date_local) AS recovery_date
    FROM days
    WHERE is_peak
)
SELECT d.symbol, peak_date, peak_close, first(date_local ORDER BY close, date_local) AS trough_date,
       min(close) AS trough_close, (min(close) - peak_close) / peak_close * 100 AS depth_pct,
       recovery_date, count(*) AS day_count
FROM days d
ASOF JOIN peaks p ON p.symbol = d.symbol AND d.date_local >= p.peak_date
WHERE NOT is_peak
GROUP BY d.symbol, peak_date, peak_close, recovery_date
