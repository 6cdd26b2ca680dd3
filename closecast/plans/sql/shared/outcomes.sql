-- uses: forecasts, series
SELECT forecasts.*, close AS outcome, predicted_price - close AS forecast_error, actual_price - close AS naive_error
FROM forecasts LEFT JOIN series ON forecasts.stock_symbol = series.stock_symbol AND target_minute = timestamp
