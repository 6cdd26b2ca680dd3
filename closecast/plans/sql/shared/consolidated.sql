-- uses: series, timed_of_valid_bars
SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY timestamp) AS row_no
FROM (
    SELECT timestamp, stock_symbol, open, high, low, close, volume::DOUBLE AS volume, bid_price, ask_price,
        market_sentiment, 'vendor' AS origin, bar_id AS source_id
    FROM series
    UNION ALL
    SELECT date_trunc('minute', bar_time), stock_symbol, open, high, low, close, volume, bid_price, ask_price,
        market_sentiment, 'stream', msg_offset
    FROM timed_of_valid_bars AS sent
    WHERE NOT EXISTS (
        FROM series WHERE series.stock_symbol = sent.stock_symbol AND series.timestamp = date_trunc('minute', bar_time)
    )
    QUALIFY row_number() OVER (
        PARTITION BY stock_symbol, date_trunc('minute', bar_time) ORDER BY bar_time DESC, msg_offset
    ) = 1
)
