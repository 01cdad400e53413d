WITH days AS (SELECT * FROM {{moving_average_point_in_time}} WHERE price_usd > 0), observed AS (
    SELECT d.weeks_in_window = 200 AS warmed_up,
           least(floor(2 * d.price_to_avg_ratio), 10)::BIGINT AS band,
           horizon::BIGINT AS horizon_days, (later.price_usd / d.price_usd - 1) * 100 AS change
    FROM days d
    JOIN (VALUES (30), (90), (365)) AS horizons(horizon) ON d.price_to_avg_ratio IS NOT NULL
    JOIN days later ON later.symbol = d.symbol AND later.date_local = d.date_local + horizon
)
SELECT warmed_up, band, horizon_days, count(*) AS observations, avg(change) AS mean_return_pct,
       median(change) AS median_return_pct, avg((change > 0)::INTEGER) AS share_up
FROM observed
GROUP BY ALL
