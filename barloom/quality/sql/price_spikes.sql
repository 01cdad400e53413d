SELECT symbol, open_time_utc, close, median(close) OVER around AS median_close,
       count(*) OVER around AS neighbours, close / median_close AS ratio
FROM {{current_bars}}
WHERE close > 0
WINDOW around AS (
    PARTITION BY symbol
    ORDER BY open_time_utc ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY neighbours >= 4 AND (close > 2 * median_close OR close < median_close / 2)
