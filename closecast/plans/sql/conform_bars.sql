SELECT DISTINCT bar_id, timestamp, coalesce(stock_symbol, 'UNKNOWN') AS stock_symbol, open, high, low, close,
    volume::DOUBLE AS volume, bid_price, ask_price, market_sentiment
FROM bar_history
