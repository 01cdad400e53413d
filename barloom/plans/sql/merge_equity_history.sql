WITH fresh AS (
    SELECT *
    FROM {{scan_equity_hourly}}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, open_time_utc
        ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC
    ) = 1
), kept AS {{settled_equity_hourly}}, factors AS (
    SELECT symbol, coalesce(median(f.close / k.close) FILTER (f.close > 0 AND k.close > 0), 1)
           AS factor
    FROM kept k
    LEFT JOIN fresh f USING (symbol, open_time_utc)
    GROUP BY symbol
)
SELECT symbol, open_time_utc, open_time_local, open, high, low, close, volume, 'fresh' AS origin
FROM fresh
UNION ALL
SELECT symbol, open_time_utc, open_time_local, open * factor, high * factor, low * factor,
       close * factor, volume, 'stored'
FROM kept k
JOIN factors USING (symbol)
WHERE NOT EXISTS (SELECT 1 FROM fresh f
    WHERE f.symbol = k.symbol AND f.open_time_utc <= k.open_time_utc)
