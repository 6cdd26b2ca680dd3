-- The signals in the hour before the end of each minute bar of {source}.
SELECT bars.stock_symbol, timestamp, count(score) AS signals, coalesce(avg(score), 0) AS market_sentiment
FROM {source} AS bars
LEFT JOIN (SELECT DISTINCT * FROM sentiment_signals WHERE isfinite(score)) AS signals
    ON bars.stock_symbol = signals.stock_symbol
    AND ts >= timestamp - INTERVAL 59 MINUTE AND ts < timestamp + INTERVAL 1 MINUTE
GROUP BY 1, 2
