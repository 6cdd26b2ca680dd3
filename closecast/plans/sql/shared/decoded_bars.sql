-- uses: members_of_bar_messages
WITH fields AS (
    SELECT msg_offset, map(list(name), list(text)) AS texts, map(list(name), list(number)) AS numbers,
        count(text) AS present, count(*) FILTER (isfinite(number) AND NOT is_text) AS finite,
        bool_or(NOT is_text AND text IS NOT NULL AND number IS NULL) AS mistyped
    FROM (SELECT *, name IN ('timestamp', 'stock_symbol') AS is_text FROM members_of_bar_messages)
    WHERE is_text OR name IN ('open', 'high', 'low', 'close', 'volume', 'returns', 'volatility', 'bid_price',
        'ask_price', 'rsi', 'ma_5', 'market_sentiment')
    GROUP BY msg_offset
)
SELECT msg_offset, broker_time, octet_length(value) AS value_bytes,
    texts['timestamp'] AS timestamp, texts['stock_symbol'] AS stock_symbol, numbers['open'] AS open,
    numbers['high'] AS high, numbers['low'] AS low, numbers['close'] AS close, numbers['volume'] AS volume,
    numbers['returns'] AS returns, numbers['volatility'] AS volatility, numbers['bid_price'] AS bid_price,
    numbers['ask_price'] AS ask_price, numbers['rsi'] AS rsi, numbers['ma_5'] AS ma_5,
    numbers['market_sentiment'] AS market_sentiment,
    CASE
        WHEN value IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'missing_field'
        WHEN doc IS NULL OR mistyped THEN 'malformed'
        WHEN coalesce(present, 0) < 14 THEN 'missing_field'
        WHEN finite < 12 THEN 'non_finite'
    END AS reject_reason
FROM objects_of_bar_messages LEFT JOIN fields USING (msg_offset)
