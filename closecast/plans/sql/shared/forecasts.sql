-- uses: timed_of_valid_predictions
SELECT * EXCLUDE (timestamp), date_trunc('minute', bar_time) + INTERVAL 1 MINUTE AS target_minute
FROM timed_of_valid_predictions
QUALIFY row_number() OVER (PARTITION BY stock_symbol, bar_time ORDER BY msg_offset) = 1
