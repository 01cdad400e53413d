WITH facts(grain, symbol, fact, download_id, day) AS (
    SELECT grain, symbol, 'fetched', NULL::BIGINT, NULL::DATE FROM equity_downloads
    WHERE grain IN ('1d', '1h')
    UNION ALL SELECT grain, symbol, 'loaded', download_id, NULL FROM {{scan_equity_daily}}
    UNION ALL SELECT grain, symbol, 'loaded', download_id, NULL FROM {{scan_equity_hourly}}
    UNION ALL SELECT '1d', symbol, 'before', NULL, NULL FROM equity_daily
    UNION ALL SELECT '1h', symbol, 'before', NULL, NULL FROM equity_hourly
    UNION ALL SELECT '1d', symbol, 'after', NULL, date_local FROM {{equity_daily_reload}}
    UNION ALL SELECT '1h', symbol, 'after', NULL, open_time_local::DATE
    FROM {{equity_hourly_reload}}
)
SELECT grain, symbol,
       CASE WHEN bool_or(fact = 'loaded') THEN 'loaded'
            WHEN bool_or(fact = 'fetched') THEN 'refused'
            ELSE 'not_fetched' END AS outcome,
       max(download_id) AS download_id,
       count(*) FILTER (fact = 'before') AS rows_before,
       count(*) FILTER (fact = 'after') AS rows_after,
       min(day) AS first_date, max(day) AS last_date
FROM facts
GROUP BY grain, symbol
