-- uses: scores_of_first_known, scores_of_featured
SELECT stock_symbol, timestamp, known_at, past.bar_id, past.actual_price AS close, past.returns, past.volatility,
    past.rsi, past.ma_5, if(past.complete, past.predicted_price, NULL) AS predicted_then,
    if(present.complete, present.predicted_price, NULL) AS predicted_now, predicted_now - predicted_then AS revision
FROM scores_of_first_known AS past JOIN scores_of_featured AS present USING (stock_symbol, timestamp)
