-- uses: scores_of_unscored
SELECT timestamp, stock_symbol, arg_min(predicted_price, msg_offset) AS predicted_price, actual_price,
    'published' AS origin
FROM valid_predictions GROUP BY ALL
UNION ALL
SELECT timestamp, stock_symbol, predicted_price, actual_price, 'backfilled' FROM scores_of_unscored
