-- uses: scores_of_featured
SELECT stock_symbol, timestamp, predicted_price, actual_price, label, model_version
FROM scores_of_featured WHERE complete
