WITH ranked AS (
    SELECT coin, date_local, value AS market_cap_usd,
           rank() OVER (PARTITION BY date_local ORDER BY value DESC) AS cap_rank,
           100 * value / sum(value) OVER (PARTITION BY date_local) AS dominance_pct
    FROM {{last_daily_values}}
    WHERE series = 'market_caps'
)
SELECT r.*, earlier.cap_rank - r.cap_rank AS rank_gain_7d
FROM ranked r
LEFT JOIN ranked earlier ON earlier.coin = r.coin AND earlier.date_local = r.date_local - 7
