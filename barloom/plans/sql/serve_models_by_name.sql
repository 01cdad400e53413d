WITH built AS MATERIALIZED {{build_models}}, refreshed AS MATERIALIZED {{refresh_all}}
SELECT 'built' AS stage, * FROM built
UNION ALL SELECT 'loaded', * FROM built WHERE model NOT LIKE 'stage%'
UNION ALL SELECT 'loaded', * FROM refreshed WHERE model LIKE 'stage%'
UNION ALL SELECT 'rebuilt', * FROM refreshed
WHERE model NOT IN ('asset_hourly', 'equity_daily', 'equity_hourly')
