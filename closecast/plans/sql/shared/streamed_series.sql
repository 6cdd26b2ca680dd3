-- uses: timed_of_valid_bars
SELECT stock_symbol, close, [returns, volatility, rsi, ma_5] AS supplied_values,
    row_number() OVER (PARTITION BY stock_symbol ORDER BY bar_time) AS row_no
FROM (
    SELECT *
    FROM timed_of_valid_bars QUALIFY row_number() OVER (PARTITION BY stock_symbol, bar_time ORDER BY msg_offset) = 1
)
