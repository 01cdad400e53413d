WITH flags AS (
    SELECT source, symbol, bar,
           open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL AS null_price,
           (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) IS TRUE AS nonpositive,
           (high < open OR high < low OR high < close OR low > open OR low > close) IS TRUE
               AS bad_range,
           (volume < 0 OR volume < taker_buy_base) IS TRUE AS bad_volume,
           (load_datetime_local <= close_time_local) IS TRUE AS unfinished
    FROM {{stored_bars}}
)
SELECT source, symbol, count(*) AS row_count, count(*) - count(DISTINCT bar) AS surplus_rows,
       count(*) FILTER (null_price) AS null_price_rows,
       count(*) FILTER (nonpositive) AS nonpositive_rows,
       count(*) FILTER (bad_range) AS bad_range_rows,
       count(*) FILTER (bad_volume) AS bad_volume_rows,
       count(*) FILTER (unfinished) AS unfinished_rows,
       count(*) FILTER (NOT (null_price OR nonpositive OR bad_range OR bad_volume OR unfinished))
           AS clean_rows
FROM flags
GROUP BY ALL
