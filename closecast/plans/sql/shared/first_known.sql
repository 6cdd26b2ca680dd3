-- uses: indicators_of_past_series
SELECT * REPLACE (stock_symbol.symbol AS stock_symbol, volume::DOUBLE AS volume),
    isfinite(open + high + low + volume + returns + bid_price + ask_price + market_sentiment) AS complete
FROM indicators_of_past_series WHERE known_at = as_of
