-- uses: indicators_of_hourly_closes
SELECT stock_symbol, timestamp, close, returns, volatility, rsi, ma_5 FROM indicators_of_hourly_closes
