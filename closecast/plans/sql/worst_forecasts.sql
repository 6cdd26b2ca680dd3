-- uses: outcomes
SELECT stock_symbol,
    (row_number() OVER (PARTITION BY stock_symbol ORDER BY abs(forecast_error) DESC, msg_offset))::INTEGER
        AS error_rank,
    msg_offset, bar_time, predicted_price, outcome, abs(forecast_error) AS abs_error
FROM outcomes WHERE outcome IS NOT NULL QUALIFY error_rank <= 5
