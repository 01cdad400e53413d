SELECT DISTINCT asset_symbol, equity_symbol
FROM symbol_pairs
WHERE asset_symbol IS NOT NULL AND equity_symbol IS NOT NULL
