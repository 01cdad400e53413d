WITH fresh AS (
    SELECT *
    FROM {{scan_equity_daily}}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date_local
        ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC
    ) = 1
), kept AS (
    SELECT * FROM {{settled_equity_daily}} WHERE symbol IN (SELECT symbol FROM fresh)
)
SELECT symbol, date_local,
       CASE WHEN k.volume IS NULL THEN 'added'
            WHEN f.volume IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome,
       k.close AS old_close, f.close AS new_close, k.volume AS old_volume, f.volume AS new_volume,
       CASE WHEN k.close > 0 AND f.close > 0 THEN f.close / k.close END AS adjustment
FROM kept k
FULL JOIN fresh f USING (symbol, date_local)
WHERE (k.open, k.high, k.low, k.close, k.volume)
    IS DISTINCT FROM (f.open, f.high, f.low, f.close, f.volume)
