-- uses: scores_of_valid_bars
SELECT timestamp, stock_symbol, predicted_price, actual_price FROM scores_of_valid_bars
