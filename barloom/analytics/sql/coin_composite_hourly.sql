SELECT coin, to_timestamp(floor(epoch(open_time_utc) / 3600) * 3600) AS hour_start,
       count(DISTINCT symbol) AS markets, sum(b.volume) AS volume,
       sum(close * b.volume) / sum(b.volume) AS weighted_close, median(close) AS median_close,
       min(close) AS min_close, max(close) AS max_close,
       first(symbol ORDER BY b.volume DESC, symbol) AS lead_symbol
FROM {{current_bars}} b
WHERE close > 0 AND b.volume > 0
GROUP BY ALL
