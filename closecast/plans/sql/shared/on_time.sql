-- uses: timed_of_valid_bars
SELECT * EXCLUDE (returns, volatility, rsi, ma_5),
    row_number() OVER (PARTITION BY stock_symbol ORDER BY msg_offset) AS row_no
FROM (
    SELECT * FROM timed_of_valid_bars
    QUALIFY coalesce(bar_time > max(bar_time) OVER (
        PARTITION BY stock_symbol ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
