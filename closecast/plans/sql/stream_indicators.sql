-- uses: indicators_of_on_time
SELECT msg_offset, sent.stock_symbol, sent.bar_time, sent.close, row_no IS NULL AS is_late, computed.returns,
    computed.volatility, computed.rsi, computed.ma_5
FROM timed_of_valid_bars AS sent LEFT JOIN indicators_of_on_time AS computed USING (msg_offset)
