WITH loaded_assets AS MATERIALIZED {{incremental_load}},
     loaded_days AS MATERIALIZED {{equity_daily_reload}},
     loaded_hours AS MATERIALIZED {{equity_hourly_reload}},
     models AS (
         WITH asset_hourly AS (FROM loaded_assets),
              equity_daily AS (FROM loaded_days),
              equity_hourly AS (FROM loaded_hours)
         SELECT * FROM {{build_models}}
     )
SELECT * FROM models
UNION ALL
SELECT * REPLACE (replace(model, 'stage_', '') AS model) FROM models WHERE model LIKE 'stage%'
