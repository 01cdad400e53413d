-- The stop comes after the batch has been marked as pending, so readers already see all of it.
WITH bars AS (
    SELECT symbol, open_time_local, trades, true AS was_stored FROM asset_hourly
    UNION ALL
    SELECT symbol, open_time_local, trades, false FROM {{appended_bars}}
)
SELECT symbol, date_trunc('month', open_time_local)::DATE AS month_start,
       count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_at_stop,
       count(*) AS rows_after, sum(trades)::BIGINT AS trades_after
FROM bars
GROUP BY ALL
