WITH rolled AS (
    SELECT symbol, open_time_local::DATE AS date_local, count(*) AS bars,
           first(open ORDER BY open_time_utc) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY open_time_utc) AS close, sum(volume) AS volume
    FROM {{settled_equity_hourly}}
    GROUP BY ALL
), spans AS (
    SELECT symbol, min(date_local) AS first_date, max(date_local) AS last_date FROM rolled
    GROUP BY ALL
)
SELECT symbol, date_local, coalesce(bars, 0) AS hourly_bars,
       r.open / nullif(d.open, 0) AS open_ratio, r.high / nullif(d.high, 0) AS high_ratio,
       r.low / nullif(d.low, 0) AS low_ratio, r.close / nullif(d.close, 0) AS close_ratio,
       r.volume / nullif(d.volume, 0) AS volume_ratio,
       CASE WHEN bars IS NULL THEN 'no_hourly'
            WHEN d.volume IS NULL THEN 'no_daily'
            WHEN open_ratio BETWEEN 0.999 AND 1.001 AND high_ratio BETWEEN 0.999 AND 1.001
             AND low_ratio BETWEEN 0.999 AND 1.001 AND close_ratio BETWEEN 0.999 AND 1.001
                 THEN 'match'
            ELSE 'differs' END AS status
FROM rolled r
FULL JOIN {{settled_equity_daily}} d USING (symbol, date_local)
JOIN spans USING (symbol)
WHERE date_local BETWEEN first_date AND last_date
