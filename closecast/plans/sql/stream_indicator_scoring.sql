-- uses: scores_of_indicators_of_on_time
SELECT msg_offset, timestamp, stock_symbol, predicted_price, actual_price
FROM scores_of_indicators_of_on_time WHERE close <> 0
