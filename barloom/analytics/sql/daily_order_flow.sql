WITH days AS (
    SELECT symbol, date_local, sum(volume) AS volume, sum(quote_volume) AS dollars,
           sum(taker_buy_base) AS bought, sum(trades) AS trades
    FROM {{current_bars}} b
    WHERE b.volume >= 0 AND quote_volume >= 0 AND taker_buy_base >= 0
    GROUP BY ALL
)
SELECT symbol, date_local, volume, dollars / nullif(volume, 0) AS vwap,
       bought / nullif(volume, 0) AS taker_buy_share, dollars / nullif(trades, 0) AS mean_trade_usd,
       volume / nullif(avg(volume) OVER (
           PARTITION BY symbol ORDER BY date_local
           RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
       ), 0) AS relative_volume
FROM days
