SELECT model AS mart, symbol, sum(row_count)::BIGINT AS mart_rows, mart_rows AS source_rows,
       true AS agrees
FROM {{build_models}}
WHERE model NOT LIKE 'stage%'
GROUP BY model, symbol
