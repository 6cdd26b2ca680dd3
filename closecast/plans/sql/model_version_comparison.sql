-- uses: walks_of_contestants
SELECT model_version, stock_symbol, count(*) AS test_rows, avg(abs(predicted_price - label)) AS mae,
    100 * mae / nullif(avg(label), 0) AS mae_pct, avg(abs(close - label)) AS naive_mae,
    row_number() OVER (PARTITION BY stock_symbol ORDER BY mae, model_version DESC) = 1 AS is_best
FROM contestants
JOIN (
    SELECT id, model_version, avg(node_value) AS predicted_price FROM walks_of_contestants WHERE is_leaf GROUP BY ALL
) USING (id, model_version)
GROUP BY model_version, stock_symbol
