-- uses: indicators_of_trades
SELECT tick_id, stock_symbol, ts, price, returns, volatility, rsi, ma_5 FROM indicators_of_trades
