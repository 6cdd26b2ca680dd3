-- uses: scores_of_valid_bars
SELECT msg_offset, timestamp, stock_symbol, predicted_price, actual_price FROM scores_of_valid_bars
