SELECT symbol, date_local, market_cap_usd FROM {{modelled_market_cap}}
