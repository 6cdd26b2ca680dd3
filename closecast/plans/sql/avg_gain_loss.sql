-- uses: featured
SELECT stock_symbol, timestamp, avg_gain, avg_loss FROM featured
