SELECT *, trades / nullif(sum(trades) OVER (PARTITION BY coin), 0) AS trades_share
FROM (
    SELECT coin, isodow(open_time_local) AS weekday, hour(open_time_local) AS hour,
           count(*) AS bars,
           sum(trades)::BIGINT AS trades, avg((close - open) / open * 100) AS mean_return_pct,
           avg(abs((close - open) / open * 100)) AS mean_abs_return_pct
    FROM {{current_bars}}
    WHERE open > 0 AND close > 0
    GROUP BY ALL
)
