WITH published(model, symbol, paired_symbol, day, close) AS (
    SELECT 'stage_asset_hourly', symbol, '', open_time_local::DATE, close FROM asset_hourly
    UNION ALL SELECT 'stage_equity_daily', symbol, '', date_local, close FROM equity_daily
    UNION ALL SELECT 'stage_equity_hourly', symbol, '', open_time_local::DATE, close
    FROM equity_hourly
    UNION ALL SELECT 'daily_bars', symbol, '', date_local, close FROM {{daily_bars}}
    UNION ALL SELECT 'weekly_moving_average', symbol, '', date_local, close FROM {{daily_closes}}
    UNION ALL SELECT 'modelled_market_cap', symbol, '', date_local, close FROM {{daily_closes}}
    UNION ALL SELECT 'pair_daily', asset_symbol, equity_symbol, date_local, asset_close
              FROM {{pair_daily}}
    UNION ALL SELECT 'pair_hourly', asset_symbol, equity_symbol, open_time_local::DATE, asset_close
              FROM {{pair_hourly}}
    UNION ALL SELECT 'pair_session', asset_symbol, equity_symbol, date_local, asset_close
              FROM {{pair_session}}
)
SELECT model, symbol, paired_symbol, count(*) AS row_count,
       min(day) AS first_date, max(day) AS last_date, sum(close) AS close_sum
FROM published
GROUP BY ALL
