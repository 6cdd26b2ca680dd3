-- uses: quotes_of_traded_bars, sentiment_of_traded_bars
SELECT stock_symbol, timestamp, open, high, low, close, volume::DOUBLE AS volume, market_sentiment,
    coalesce(bid_price, 0.985 * close) AS bid_price, coalesce(ask_price, 1.015 * close) AS ask_price,
    row_number() OVER (PARTITION BY stock_symbol ORDER BY timestamp) AS row_no
FROM traded_bars
JOIN quotes_of_traded_bars USING (stock_symbol, timestamp)
JOIN sentiment_of_traded_bars USING (stock_symbol, timestamp)
