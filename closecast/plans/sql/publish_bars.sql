-- uses: featured
SELECT stock_symbol AS message_key, strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp, stock_symbol, open, high,
    low,
    close, volume, returns, volatility, bid_price, ask_price, rsi, ma_5, market_sentiment
FROM featured WHERE complete
