WITH series AS (
    SELECT source, symbol, max(open_time_local)::DATE AS last_bar_date,
           max(load_datetime_local) AS last_load
    FROM {{stored_bars}}
    GROUP BY ALL
)
SELECT *, DATE '2025-07-30' - last_bar_date AS days_stale,
       max(last_bar_date) OVER (PARTITION BY source) - last_bar_date AS days_behind_source,
       len([d FOR d IN range(last_load::DATE + 1, DATE '2025-07-30', INTERVAL 1 DAY)
           IF isodow(d) <= 5])
           AS missed_runs
FROM series
