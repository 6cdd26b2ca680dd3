-- uses: walks_of_points_of_valid_bars
SELECT msg_offset, stock_symbol, avg(node_value) AS predicted_price, stddev_pop(node_value) AS tree_stddev,
    list(node_value ORDER BY node_value)[(count(*) + 19) // 20] AS band_low,
    list(node_value ORDER BY node_value)[(19 * count(*) + 19) // 20] AS band_high
FROM points_of_valid_bars JOIN walks_of_points_of_valid_bars USING (id) WHERE is_leaf GROUP BY 1, 2
