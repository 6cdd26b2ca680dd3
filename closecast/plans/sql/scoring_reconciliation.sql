-- uses: deliveries
SELECT stock_symbol, timestamp, close, sent, scored,
    CASE WHEN sent = 0 THEN 'orphan' WHEN scored < sent THEN 'lost' ELSE 'repeated' END AS finding
FROM deliveries WHERE sent <> scored
