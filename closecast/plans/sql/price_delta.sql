-- uses: featured
SELECT stock_symbol, timestamp, close, delta FROM featured
