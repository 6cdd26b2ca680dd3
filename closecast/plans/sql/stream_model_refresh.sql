-- uses: walks_of_swapped
SELECT msg_offset, timestamp, stock_symbol, avg(node_value) AS predicted_price, close AS actual_price, model_version
FROM swapped JOIN walks_of_swapped USING (id, model_version) WHERE is_leaf GROUP BY ALL
