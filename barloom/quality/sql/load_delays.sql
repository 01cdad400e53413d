WITH bars AS (
    SELECT *,
           floor(epoch_us(load_datetime_local) / 1000)::BIGINT + 3600000 * CASE
               WHEN timezone('America/New_York',
                   timezone('UTC', load_datetime_local + INTERVAL 4 HOUR))
                    = load_datetime_local THEN 4
               ELSE 5
           END AS load_ms,
           load_ms - floor(epoch_us(close_time_utc) / 1000)::BIGINT AS delay,
           max(open_time_utc) OVER (
               PARTITION BY symbol
               ORDER BY load_datetime_local RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
           ) AS loaded_up_to
    FROM asset_hourly
)
SELECT load_datetime_local, load_ms, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
       min(delay) AS min_delay_ms, avg(delay) AS mean_delay_ms, max(delay) AS max_delay_ms,
       count(*) FILTER (loaded_up_to >= open_time_utc) AS late_rows
FROM bars
GROUP BY ALL
