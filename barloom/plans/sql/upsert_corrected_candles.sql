WITH kept AS (SELECT * EXCLUDE (date_local) FROM {{current_bars}}), incoming AS (
    SELECT * EXCLUDE (page_id, candle_index)
    FROM {{stamp_load_time}}
    WHERE open_time_local >= '2017-01-01' AND close_time_utc < fetched_at
    QUALIFY row_number() OVER (
        PARTITION BY symbol, open_time_utc ORDER BY fetched_at DESC, page_id DESC, candle_index DESC
    ) = 1
), changes AS (
    SELECT i.* EXCLUDE (fetched_at), if(k.trades IS NULL, 'inserted', 'updated') AS outcome
    FROM incoming i
    LEFT JOIN kept k USING (symbol, open_time_utc)
    WHERE k.trades IS NULL OR (
        timezone('America/New_York', i.fetched_at) > k.load_datetime_local
        AND (i.close_time_utc, i.trades, i.open, i.high, i.low, i.close, i.volume, i.quote_volume,
             i.taker_buy_base, i.taker_buy_quote)
            IS DISTINCT FROM
            (k.close_time_utc, k.trades, k.open, k.high, k.low, k.close, k.volume, k.quote_volume,
             k.taker_buy_base, k.taker_buy_quote)
    )
)
SELECT *, 'kept' AS outcome FROM kept ANTI JOIN changes USING (symbol, open_time_utc)
UNION ALL BY NAME
SELECT * FROM changes
