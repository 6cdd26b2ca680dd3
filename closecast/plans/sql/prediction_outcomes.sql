-- uses: outcomes
SELECT msg_offset, stock_symbol, bar_time, predicted_price, actual_price, target_minute, outcome, forecast_error,
    naive_error
FROM outcomes
