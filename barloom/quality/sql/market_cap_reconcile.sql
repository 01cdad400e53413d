SELECT symbol, date_local, coin, market_cap_usd AS modelled_cap, value AS reported_cap,
       market_cap_usd / value AS cap_ratio,
       avg(market_cap_usd / value) OVER (
           PARTITION BY symbol ORDER BY date_local RANGE INTERVAL 29 DAY PRECEDING
       ) AS mean_ratio_30d
FROM {{scheduled_market_cap}}
JOIN {{last_daily_values}} USING (coin, date_local)
WHERE series = 'market_caps' AND market_cap_usd IS NOT NULL
