-- uses: timed_of_valid_predictions, timed_of_valid_bars
SELECT msg_offset AS prediction_offset, bar_offset, stock_symbol, bar_time, predicted_price, next_close,
    abs(predicted_price - next_close) AS abs_error
FROM (SELECT *, date_trunc('minute', bar_time) + INTERVAL 1 MINUTE AS target FROM timed_of_valid_predictions)
JOIN (
    SELECT stock_symbol, date_trunc('minute', bar_time) AS target, min(msg_offset) AS bar_offset,
        arg_min(close, msg_offset) AS next_close
    FROM timed_of_valid_bars GROUP BY 1, 2
) USING (stock_symbol, target)
