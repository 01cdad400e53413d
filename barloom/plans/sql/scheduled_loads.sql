WITH RECURSIVE runs AS (
    SELECT row_number() OVER (ORDER BY day) AS run_no,
           make_timestamp(2025, 7, day, 18, 15, 0) AS run_time_local,
           timezone('America/New_York', run_time_local) AS run_time
    FROM (VALUES (24), (25), (28), (29), (30)) AS days(day)
), visible AS MATERIALIZED (
    SELECT run_no, symbol, epoch_ms(open_time_utc) AS open_ms,
           epoch_ms(last(close_time_utc ORDER BY fetched_at, page_id, candle_index)) AS close_ms
    FROM runs
    JOIN {{decode_candles}} ON fetched_at <= run_time AND open_time_utc < run_time
    WHERE close_time_utc < fetched_at
    GROUP BY ALL
), log(run_no, symbol, resume_ms, rows_appended, table_rows, next_ms) AS (
    SELECT 0::BIGINT, symbol, resume_ms, 0::BIGINT, count(open_time_utc), resume_ms
    FROM {{high_water_mark}}
    LEFT JOIN asset_hourly USING (symbol)
    GROUP BY symbol, resume_ms
    UNION ALL
    SELECT l.run_no + 1, l.symbol, l.next_ms, count(v.open_ms), l.table_rows + count(v.open_ms),
           greatest(l.next_ms, max(v.close_ms) + 1)
    FROM log l
    LEFT JOIN visible v
        ON v.run_no = l.run_no + 1 AND v.symbol = l.symbol AND v.open_ms >= l.next_ms
    WHERE l.run_no < 5
    GROUP BY l.run_no, l.symbol, l.next_ms, l.table_rows
)
SELECT run_time_local, symbol, resume_ms,
       if(table_rows = rows_appended, 'full', 'incremental') AS load_mode, rows_appended, table_rows
FROM log
JOIN runs USING (run_no)
WHERE EXISTS (SELECT 1 FROM candle_pages p WHERE p.symbol = log.symbol AND p.fetched_at <= run_time)
