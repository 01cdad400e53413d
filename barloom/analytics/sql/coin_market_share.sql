WITH bars AS (
    SELECT *, CASE WHEN count(*) OVER instant > 1 THEN close / median(close) OVER instant END
           AS premium
    FROM {{current_bars}}
    WHERE close > 0 AND quote_volume > 0
    WINDOW instant AS (PARTITION BY coin, open_time_utc)
)
SELECT coin, date_trunc('month', date_local)::DATE AS month_start, symbol,
       sum(quote_volume) AS quote_volume,
       sum(quote_volume) / sum(sum(quote_volume)) OVER (PARTITION BY coin, month_start)
           AS turnover_share,
       count(premium) AS compared_bars, avg(premium) AS mean_premium, max(premium) AS max_premium
FROM bars
GROUP BY coin, month_start, symbol
