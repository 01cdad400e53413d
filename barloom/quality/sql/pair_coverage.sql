SELECT p.*,
       (SELECT count(DISTINCT open_time_local::DATE) FROM asset_hourly
           WHERE symbol = p.asset_symbol) AS asset_days,
       (SELECT count(DISTINCT date_local) FROM equity_daily WHERE symbol = p.equity_symbol)
           AS equity_days,
       (SELECT count(DISTINCT date_local) FROM {{pair_daily}} m
        WHERE m.asset_symbol = p.asset_symbol AND m.equity_symbol = p.equity_symbol) AS shared_days,
       (SELECT count(DISTINCT date_local) FROM {{pair_session}} m
        WHERE m.asset_symbol = p.asset_symbol AND m.equity_symbol = p.equity_symbol)
            AS session_days,
       (SELECT count(DISTINCT open_time_local) FROM equity_hourly WHERE symbol = p.equity_symbol)
           AS equity_hours,
       (SELECT count(DISTINCT open_time_local) FROM {{pair_hourly}} m
        WHERE m.asset_symbol = p.asset_symbol AND m.equity_symbol = p.equity_symbol) AS exact_hours,
       (SELECT count(DISTINCT open_time_local) FROM {{pair_hourly_aligned}} m
        WHERE m.asset_symbol = p.asset_symbol AND m.equity_symbol = p.equity_symbol)
            AS aligned_hours
FROM {{listed_pairs}} p
