-- uses: timed_of_valid_predictions
SELECT stock_symbol, bar_time, msg_offset, predicted_price, actual_price,
    count(*) OVER (PARTITION BY stock_symbol) AS messages
FROM timed_of_valid_predictions
QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY bar_time DESC, msg_offset DESC) = 1
