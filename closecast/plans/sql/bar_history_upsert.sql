-- uses: series
SELECT stock_symbol, timestamp, bar_id, open, high, low, close, volume, bid_price, ask_price, market_sentiment,
    loaded_at
FROM series
