SELECT symbol, date_local, close AS price_usd, moving_avg, weeks_in_window, weekly_close,
       CASE WHEN moving_avg > 0 THEN round((close / moving_avg)::DECIMAL(38, 9), 4)::DOUBLE END
           AS price_to_avg_ratio
FROM {{join_week_to_days}}
JOIN {{rolling_mean}} USING (symbol, week_start)
JOIN {{rolling_count}} USING (symbol, week_start)
