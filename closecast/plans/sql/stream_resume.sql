-- uses: scores_of_valid_bars, arrivals
SELECT msg_offset, timestamp, stock_symbol, predicted_price, actual_price,
    if(arrival_no <= arrivals // 2, 1, 2) AS run_no
FROM scores_of_valid_bars JOIN arrivals USING (msg_offset)
