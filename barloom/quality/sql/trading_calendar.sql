WITH dates AS (
    SELECT unnest(generate_series(min(date_local), max(date_local), INTERVAL 1 DAY))::DATE
           AS date_local
    FROM equity_daily
), last_hours AS (
    SELECT symbol, open_time_local::DATE AS date_local, max(hour(open_time_local)) AS hour
    FROM equity_hourly
    GROUP BY ALL
), described AS (
    SELECT date_local,
           (SELECT count(DISTINCT symbol) FROM equity_daily e WHERE e.date_local = d.date_local)
               AS equities,
           (SELECT hour FROM last_hours h WHERE h.date_local = d.date_local
            GROUP BY hour ORDER BY count(*) DESC, hour DESC LIMIT 1) AS last_hour
    FROM dates d
)
SELECT date_local,
       CASE WHEN equities > 0 THEN if(last_hour < 15, 'early_close', 'open')
            WHEN isodow(date_local) > 5 THEN 'weekend'
            ELSE 'holiday' END AS day_type,
       equities, last_hour
FROM described
