WITH runs AS (
    SELECT source, id AS response_id, fetched_at,
           if(fetched_at < TIMESTAMPTZ '2025-07-30 00:00:00-04' AND id % 3 <> 0, 1, 2) AS run_no
    FROM (
        SELECT 'candle_pages' AS source, page_id AS id, fetched_at FROM candle_pages
        UNION ALL SELECT 'equity_downloads', download_id, fetched_at FROM equity_downloads
        UNION ALL SELECT 'chart_pages', chart_id, fetched_at FROM chart_pages
    )
), candles AS MATERIALIZED (
    SELECT c.*, run_no
    FROM {{decode_candles}} c
    JOIN runs ON source = 'candle_pages' AND response_id = page_id
    JOIN {{high_water_mark}} marks ON marks.symbol = c.symbol
    WHERE epoch_ms(open_time_utc) >= resume_ms AND open_time_local < '2025-07-30 18:00:00'
      AND close_time_utc < c.fetched_at
), first_bars AS MATERIALIZED (
    FROM candles
    WHERE run_no = 1
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time_utc
                               ORDER BY fetched_at DESC, page_id DESC, candle_index DESC) = 1
), second_bars AS (
    SELECT page_id
    FROM candles
    LEFT JOIN (SELECT symbol, max(close_time_utc) AS reached FROM first_bars GROUP BY symbol)
        USING (symbol)
    WHERE reached IS NULL OR open_time_utc > reached
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time_utc
                               ORDER BY fetched_at DESC, page_id DESC, candle_index DESC) = 1
), instants AS (
    SELECT chart_id, coin, count(*) FILTER (series = 'prices') AS prices,
           count(*) FILTER (series = 'market_caps') * count(*) FILTER (series = 'total_volumes')
               AS partners
    FROM (SELECT chart_id, coin, series, unnest(points)::DOUBLE[] AS p FROM {{good_chart_pages}})
    GROUP BY chart_id, coin, p[1]
), snapshots(source, response_id, subject, size) AS (
    SELECT 'equity_downloads', download_id, grain || symbol, count(*)
    FROM {{decode_equity_downloads}}
    WHERE date_local >= if(grain = '1d', DATE '2017-01-01', DATE '2023-08-01')
    GROUP BY ALL
    UNION ALL
    SELECT 'chart_pages', chart_id, coin, sum(prices * partners) FROM instants WHERE prices > 0
    GROUP BY ALL
), contributions(source, response_id, loaded, kept) AS (
    SELECT 'candle_pages', page_id, count(*), count(*)
    FROM (SELECT page_id FROM first_bars UNION ALL FROM second_bars)
    GROUP BY ALL
    UNION ALL
    SELECT source, response_id, if(coalesce(min(run_no) OVER newer, 3) > run_no, size, 0),
           if(count(*) OVER newer = 0, size, 0)
    FROM snapshots
    JOIN runs USING (source, response_id)
    WINDOW newer AS (PARTITION BY source, subject ORDER BY fetched_at, response_id
                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT source, response_id, subject, status, run_no::BIGINT AS run_no,
       coalesce(loaded, 0)::BIGINT AS rows_loaded, coalesce(kept, 0)::BIGINT AS rows_kept
FROM {{landing_verdicts}}
JOIN runs USING (source, response_id)
LEFT JOIN contributions USING (source, response_id)
