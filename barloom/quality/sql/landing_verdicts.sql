WITH responses(source, response_id, subject, record_count) AS (
    SELECT 'candle_pages', page_id, p.symbol, len(candles)
    FROM candle_pages p LEFT JOIN {{good_candle_pages}} USING (page_id)
    UNION ALL
    SELECT 'equity_downloads', download_id, d.symbol, max(line_no) FILTER (is_good)
    FROM equity_downloads d LEFT JOIN {{download_lines}} USING (download_id)
    GROUP BY download_id, d.symbol
    UNION ALL
    SELECT 'chart_pages', c.chart_id, c.coin, len(points)
    FROM chart_pages c LEFT JOIN {{good_chart_pages}} g
        ON g.chart_id = c.chart_id AND series = 'prices'
)
SELECT source, response_id, subject,
       CASE WHEN record_count > 0 THEN 'ok' WHEN record_count = 0 THEN 'empty' ELSE 'bad' END
           AS status,
       record_count
FROM responses
