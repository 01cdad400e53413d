WITH RECURSIVE pairs AS {{listed_pairs}}, reach(asset_symbol, reached) AS (
    SELECT asset_symbol, asset_symbol FROM pairs
    UNION
    SELECT r.asset_symbol, b.asset_symbol
    FROM reach r
    JOIN pairs a ON a.asset_symbol = r.reached
    JOIN pairs b ON b.equity_symbol = a.equity_symbol
), named AS (
    SELECT asset_symbol, min(reached) AS group_name FROM reach GROUP BY ALL
), members AS (
    SELECT 'asset' AS kind, asset_symbol AS symbol, group_name FROM named
    UNION
    SELECT 'equity', equity_symbol, group_name FROM named JOIN pairs USING (asset_symbol)
)
SELECT *, count(*) FILTER (kind = 'asset') OVER (PARTITION BY group_name) AS assets,
       count(*) FILTER (kind = 'equity') OVER (PARTITION BY group_name) AS equities
FROM members
