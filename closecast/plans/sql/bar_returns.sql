-- uses: featured
SELECT stock_symbol, timestamp, close, returns FROM featured
