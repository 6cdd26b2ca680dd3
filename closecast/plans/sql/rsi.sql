-- uses: featured
SELECT stock_symbol, timestamp, close, rsi FROM featured
