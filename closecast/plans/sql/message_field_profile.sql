-- uses: members_of_bar_messages
SELECT name AS field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN number IS NOT NULL THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    json_type = 'string' AND name IN ('timestamp', 'stock_symbol')
        OR json_type = 'number' AND name IN ('open', 'high', 'low', 'close', 'volume', 'returns', 'volatility',
            'bid_price', 'ask_price', 'rsi', 'ma_5', 'market_sentiment') AS expected
FROM members_of_bar_messages GROUP BY 1, 2
