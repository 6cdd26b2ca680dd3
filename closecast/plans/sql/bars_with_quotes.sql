-- uses: quotes_of_series
SELECT stock_symbol, timestamp, close, quote_id, quotes.bid_price, quotes.ask_price, quote_age_seconds
FROM series JOIN quotes_of_series AS quotes USING (stock_symbol, timestamp)
