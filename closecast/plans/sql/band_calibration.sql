-- uses: walks_of_points_of_holdout
SELECT stock_symbol, count(*) AS test_rows, count(*) FILTER (label < band_low) AS below_band,
    count(*) FILTER (label > band_high) AS above_band, 1 - (below_band + above_band) / test_rows AS coverage,
    avg(band_high - band_low) AS mean_band_width
FROM points_of_holdout
JOIN (
    SELECT id, list(node_value ORDER BY node_value)[(count(*) + 19) // 20] AS band_low,
        list(node_value ORDER BY node_value)[(19 * count(*) + 19) // 20] AS band_high
    FROM walks_of_points_of_holdout WHERE is_leaf GROUP BY id
) USING (id)
GROUP BY stock_symbol
