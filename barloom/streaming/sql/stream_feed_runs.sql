WITH times AS (
    SELECT symbol, open_time_utc, count(*) AS copies,
           epoch_us(open_time_utc) - lag(epoch_us(open_time_utc)) OVER (PARTITION BY symbol
               ORDER BY open_time_utc)
               > 5400000000 AS is_break
    FROM asset_hourly
    GROUP BY symbol, open_time_utc
), runs AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY symbol ORDER BY open_time_utc) AS run
    FROM times
)
SELECT symbol, min(open_time_utc) AS first_open, max(open_time_utc) AS last_open,
       sum(copies)::BIGINT AS row_count
FROM runs
GROUP BY symbol, run
