SELECT date_local, if(daily_return_pct > 0, 'gain', 'loss') AS side,
       row_number() OVER (
           PARTITION BY date_local, daily_return_pct > 0 ORDER BY abs(daily_return_pct) DESC, symbol
       ) AS place,
       symbol, daily_return_pct, close, quote_volume
FROM {{daily_bars}}
WHERE daily_return_pct <> 0
QUALIFY place <= 10
