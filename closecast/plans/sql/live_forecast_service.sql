-- uses: scores_of_valid_bars
SELECT timestamp, stock_symbol, predicted_price, actual_price, wave
FROM scores_of_valid_bars
JOIN (
    SELECT msg_offset, if(row_number() OVER (ORDER BY msg_offset) <= count(*) OVER () // 2, 1, 2) AS wave
    FROM bar_messages
) USING (msg_offset)
