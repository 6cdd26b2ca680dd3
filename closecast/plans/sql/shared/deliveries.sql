-- uses: valid_bars, valid_predictions
SELECT stock_symbol, timestamp, close, coalesce(sent, 0) AS sent, coalesce(scored, 0) AS scored, sent_at, scored_at
FROM (SELECT stock_symbol, timestamp, close, count(*) AS sent, min(broker_time) AS sent_at FROM valid_bars GROUP BY ALL)
FULL JOIN (
    SELECT stock_symbol, timestamp, actual_price AS close, count(*) AS scored, min(broker_time) AS scored_at
    FROM valid_predictions GROUP BY ALL
) USING (stock_symbol, timestamp, close)
