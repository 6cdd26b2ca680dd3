-- uses: forecasts
SELECT forecast_minute,
    (row_number() OVER (PARTITION BY forecast_minute ORDER BY abs(predicted_move) DESC, stock_symbol))::INTEGER
        AS move_rank,
    stock_symbol, predicted_price, actual_price, predicted_move
FROM (
    SELECT *, date_trunc('minute', bar_time) AS forecast_minute,
        (predicted_price - actual_price) / actual_price AS predicted_move
    FROM forecasts QUALIFY row_number() OVER (PARTITION BY stock_symbol, target_minute ORDER BY bar_time DESC) = 1
)
WHERE actual_price > 0 QUALIFY move_rank <= 5
