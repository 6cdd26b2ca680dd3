-- uses: featured
SELECT stock_symbol, timestamp, close, ma_5 FROM featured
