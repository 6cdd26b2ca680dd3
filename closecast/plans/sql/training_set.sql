-- uses: examples
SELECT stock_symbol, timestamp, open, high, low, volume, returns, volatility, bid_price, ask_price, rsi, ma_5,
    market_sentiment, label, split
FROM examples
