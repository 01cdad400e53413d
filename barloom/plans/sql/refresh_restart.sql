WITH loaded_assets AS MATERIALIZED {{incremental_load}},
     loaded_days AS MATERIALIZED {{equity_daily_reload}}
SELECT * FROM (
    WITH asset_hourly AS (FROM loaded_assets), equity_daily AS (FROM loaded_days)
    SELECT * FROM {{pair_daily}}
)
