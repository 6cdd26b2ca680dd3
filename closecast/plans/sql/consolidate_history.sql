-- uses: indicators_of_consolidated
SELECT timestamp, stock_symbol, open, high, low, close, volume, returns, volatility, bid_price, ask_price, rsi, ma_5,
    market_sentiment, label, origin, source_id
FROM indicators_of_consolidated
