-- uses: featured
SELECT stock_symbol, timestamp, close, label FROM featured
