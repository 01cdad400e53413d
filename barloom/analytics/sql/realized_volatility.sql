WITH days AS (
    SELECT symbol, date_local, count(*) AS bars, sum(ln(close / open) ** 2) AS squares
    FROM {{current_bars}}
    WHERE open > 0 AND close > 0
    GROUP BY ALL
)
SELECT symbol, date_local, bars, sqrt(squares) AS daily_vol,
       (sum(bars) OVER recent)::BIGINT AS bars_30d,
       sqrt(8760 * sum(squares) OVER recent / bars_30d) AS annual_vol_30d
FROM days
WINDOW recent AS (PARTITION BY symbol ORDER BY date_local RANGE INTERVAL 29 DAY PRECEDING)
