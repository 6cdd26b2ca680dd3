-- uses: featured
SELECT stock_symbol, timestamp, close, volatility FROM featured
