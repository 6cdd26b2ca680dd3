-- uses: valid_bars, valid_predictions
SELECT * FROM valid_bars
ANTI JOIN (SELECT *, actual_price AS close FROM valid_predictions) USING (stock_symbol, timestamp, close)
QUALIFY row_number() OVER (PARTITION BY stock_symbol, timestamp, close ORDER BY msg_offset) = 1
